"""Small files in the shared folder that the driver itself reads and writes, such as log entries.

They are reached through the file systems that Spark is set up with, so a path may have any scheme.
"""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _opened(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names in a folder, sorted; none if there is no such folder."""
    files, place = _opened(spark, folder)
    return sorted(status.getPath().getName() for status in files.listStatus(place)) if files.exists(place) else []


def read_file(spark: SparkSession, path: str) -> str:
    files, place = _opened(spark, path)
    stream = files.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Removes a folder and all in it. Callers pass only folders that they wrote themselves."""
    files, place = _opened(spark, folder)
    files.delete(place, True)


def _rename_once(spark: SparkSession, source, target) -> None:
    """Renames unless the target exists, in one step where the file system has one, as HDFS does."""
    options = spark._jvm.org.apache.hadoop.fs.Options.Rename
    none = spark.sparkContext._gateway.new_array(options, 1)
    none[0] = options.NONE
    context = spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(source, target, none)


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a file with its whole text, unless it exists: of several writers exactly one gets True."""
    files, target = _opened(spark, path)
    files.mkdirs(target.getParent())
    draft = spark._jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    try:
        if files.getScheme() == "file":
            # A local rename would silently replace an entry; a second link to the draft never does.
            os.link(draft.toUri().getPath(), target.toUri().getPath())
        else:
            _rename_once(spark, draft, target)
        return True
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    finally:
        files.delete(draft, False)
