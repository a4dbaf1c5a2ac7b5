"""Agency hierarchy: the ultimate primary agency of every agency.

Links are the distinct (agency, primary) pairs with different ids; an agency
with several links follows the one to its smallest primary id. All agencies
walk at once, and in every round each jumps as far as the agency it stands on
has already come. Distances double that way, so a chain of a million links
takes about 20 rounds and no row grows with the length of its chain.

An agency that meets its own id as the smallest on its way is the smallest of a
cycle. Its link is then taken away, which turns the cycle into a chain that ends
there. Every round's state is checkpointed into the session's shared checkpoint
folder, so the plan stays short and a lost executor's work starts from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policy_mart.schema import AGENCY_ID, PRIMARY_AGENCY_ID

ROOT = "root_agency_id"
DEPTH = "depth"


def agency_links(staging: DataFrame) -> DataFrame:
    """One link per agency: to its smallest primary id other than itself."""
    return (
        staging.where(F.col(PRIMARY_AGENCY_ID).isNotNull() & (F.col(PRIMARY_AGENCY_ID) != F.col(AGENCY_ID)))
        .groupBy(F.col(AGENCY_ID).alias("_from"))
        .agg(F.min(PRIMARY_AGENCY_ID).alias("_to"))
    )


def _walk(links: DataFrame) -> DataFrame:
    """Where each linked agency gets to: ``_at`` after ``_steps`` links, ``_least`` id on the way, and whether it is ``_open``.

    Only agencies on a cycle, or on the way to one, are still open at the end. By then ``_least``
    is the smallest id of the cycle for all agencies on it.
    """
    linked = links.select(F.col("_from").alias("_next"))
    walks = links.join(linked, F.col("_to") == F.col("_next"), "left").select(
        "_from", F.col("_to").alias("_at"), F.lit(1).cast("bigint").alias("_steps"), F.col("_to").alias("_least"),
        F.col("_next").isNotNull().alias("_open"), F.lit(True).alias("_moved"),
    ).checkpoint()
    before = None
    while True:
        still = tuple(walks.agg(F.count_if("_open"), F.count_if(F.col("_open") & F.col("_moved"))).first())
        # As long as a chain that ends is still open, every round closes some agency on it.
        if still[0] == 0 or (still[1] == 0 and still[0] == before):
            return walks
        before = still[0]
        ahead = walks.select(F.col("_from").alias("_mid"), *[F.col(name).alias(f"{name}_on") for name in ("_at", "_steps", "_least", "_open")])
        least = F.least("_least", "_least_on")
        further = walks.where("_open").join(ahead, F.col("_at") == F.col("_mid")).select(
            "_from", F.col("_at_on").alias("_at"), (F.col("_steps") + F.col("_steps_on")).alias("_steps"), least.alias("_least"),
            F.col("_open_on").alias("_open"), (least != F.col("_least")).alias("_moved"),
        )
        walks = walks.where("NOT _open").unionByName(further).checkpoint()


def hierarchy_roots(staging: DataFrame) -> DataFrame:
    """Per agency: the first id reached without a link of its own, and the steps to it.

    On a cycle the root is the smallest id on the cycle and the depth the steps
    from the agency to that id.
    """
    links = agency_links(staging).checkpoint()
    walks = _walk(links)
    ends = walks.where("_open AND _least = _from").select("_from")
    if not ends.isEmpty():
        walks = _walk(links.join(ends, "_from", "left_anti"))
    agencies = staging.select(AGENCY_ID).distinct()
    return agencies.join(walks, F.col(AGENCY_ID) == F.col("_from"), "left").select(
        AGENCY_ID, F.coalesce("_at", AGENCY_ID).alias(ROOT), F.coalesce("_steps", F.lit(0)).cast("int").alias(DEPTH)
    )
