"""Hierarchy roots and attribute history against step-by-step Python walks."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from compare import rows
from policy_mart.plans import hierarchy, history
from policy_mart.sources.tables import read_figures


def brute_roots(pairs, agencies):
    links = {}
    for a, p in pairs:
        if p is not None and a != p:
            links[a] = min(p, links.get(a, p))
    out = {}
    for a in agencies:
        path = [a]
        while True:
            nxt = links.get(path[-1])
            if nxt is None:
                out[a] = (path[-1], len(path) - 1)
                break
            if nxt in path:
                root = min(path[path.index(nxt):])
                out[a] = (root, path.index(root))
                break
            path.append(nxt)
    return out


def test_roots_on_made_up_links(spark):
    pairs = [(1, 2), (2, 3), (3, None), (4, 4), (5, 6), (6, 7), (7, 5), (8, 6), (9, 100), (9, 50), (10, 11), (11, 10)]
    df = spark.createDataFrame(pairs, "AGENCY_ID bigint, PRIMARY_AGENCY_ID bigint")
    got = {r.AGENCY_ID: (r.root_agency_id, r.depth) for r in hierarchy.hierarchy_roots(df).collect()}
    assert got == brute_roots(pairs, {a for a, _ in pairs})
    assert got[8] == (5, 3) and got[9] == (50, 1) and got[4] == (4, 0)


def test_roots_of_long_chains_and_cycles(spark):
    """Made-up links: a chain of 300, a cycle of 200 and a chain of 150 smaller ids that leads into it."""
    chain = [(agency, agency + 1) for agency in range(10_000, 10_300)]
    cycle = [(20_000 + (at * 37) % 200, 20_000 + ((at + 1) * 37) % 200) for at in range(200)]
    tail = [(agency, agency - 1) for agency in range(101, 250)] + [(100, 20_050)]
    pairs = [*chain, *cycle, *tail]
    df = spark.createDataFrame(pairs, "AGENCY_ID bigint, PRIMARY_AGENCY_ID bigint")
    got = {r.AGENCY_ID: (r.root_agency_id, r.depth) for r in hierarchy.hierarchy_roots(df).collect()}
    assert got == brute_roots(pairs, {a for a, _ in pairs})


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_roots_on_tables(spark, request, which):
    staging = read_figures(spark, request.getfixturevalue(which))
    pairs = [tuple(r) for r in staging.select("AGENCY_ID", "PRIMARY_AGENCY_ID").distinct().collect()]
    got = {r.AGENCY_ID: (r.root_agency_id, r.depth) for r in hierarchy.hierarchy_roots(staging).collect()}
    assert got == brute_roots(pairs, {a for a, _ in pairs})


def _key(v):
    return (v is not None, v)


def brute_history(rows):
    by_year = {}
    for a, y, p, ind, ven in rows:
        if y is not None:
            by_year.setdefault((a, y), Counter())[(p, ind, ven)] += 1
    best = {}
    for k, c in by_year.items():
        best[k] = sorted(c.items(), key=lambda kv: (-kv[1], [_key(x) for x in kv[0]]))[0][0]
    out = []
    for a in sorted({a for a, _ in best}):
        years = sorted(y for b, y in best if b == a)
        start = years[0]
        for i, y in enumerate(years):
            last = i == len(years) - 1
            if last or years[i + 1] != y + 1 or best[(a, years[i + 1])] != best[(a, y)]:
                out.append((a, start, y, *best[(a, y)], last))
                if not last:
                    start = years[i + 1]
    return sorted(out, key=str)


def test_history_on_made_up_rows(spark):
    rows = [
        (1, 2010, 1, "N", None), (1, 2011, 1, "N", None), (1, 2012, 1, "Y", "V"), (1, 2012, 1, "Y", "V"),
        (1, 2012, 1, "N", None), (1, 2014, 1, "Y", "V"), (2, 2010, None, "Y", "a"), (2, 2010, 5, "Y", "a"),
        (2, 2011, 5, "Y", "a"), (2, None, 9, "Y", "z"),
    ]
    df = spark.createDataFrame(rows, "AGENCY_ID bigint, STAT_PROFILE_DATE_YEAR int, PRIMARY_AGENCY_ID bigint, VENDOR_IND string, VENDOR string")
    got = sorted((tuple(r) for r in history.agency_dim_history(df).collect()), key=str)
    assert got == brute_history(rows)


def test_history_merged_year_by_year_equals_rebuild(spark, odd, tmp_path):
    """Late years take their place, restated ones replace what was known, and merging again writes nothing."""
    staging = read_figures(spark, odd).where("STAT_PROFILE_DATE_YEAR >= 2011")
    yearly = history.yearly_attributes(staging).persist()
    years = sorted(r[0] for r in yearly.select("STAT_PROFILE_DATE_YEAR").distinct().collect())
    table = history.history_changes(spark, str(tmp_path))
    wrong = yearly.where(f"STAT_PROFILE_DATE_YEAR = {years[1]}").withColumn("VENDOR", F.lit("restated later"))
    history.merge_years(table, wrong)
    for year in [years[0], *years[2:], years[1]]:
        history.merge_years(table, yearly.where(f"STAT_PROFILE_DATE_YEAR = {year}"))
    version = table.log().version
    history.merge_years(table, yearly)
    assert table.log().version == version == len(years) + 1
    assert rows(history.current_history(table)) == rows(history.agency_dim_history(staging))


def test_a_merge_writes_only_the_runs_it_changes(spark, tmp_path):
    yearly = spark.createDataFrame([(agency, year, 1, "N", None) for agency in (1, 2) for year in (2010, 2011)], "AGENCY_ID bigint, STAT_PROFILE_DATE_YEAR int, PRIMARY_AGENCY_ID bigint, VENDOR_IND string, VENDOR string")
    table = history.history_changes(spark, str(tmp_path))
    history.merge_years(table, yearly)
    more = spark.createDataFrame([(1, 2012, 1, "N", None), (2, 2012, 1, "Y", "V"), (2, 2010, 9, "N", None)], yearly.schema)
    history.merge_years(table, more)
    assert {tuple(r)[:3] for r in table.rows().where("version = 2").collect()} == {(1, 2010, 2012), (2, 2010, 2010), (2, 2011, 2011), (2, 2012, 2012)}


def test_merges_at_the_same_time_are_both_kept(spark, odd, tmp_path):
    staging = read_figures(spark, odd).where("STAT_PROFILE_DATE_YEAR IN (2014, 2015, 2016)")
    yearly = history.yearly_attributes(staging).persist()
    table = history.history_changes(spark, str(tmp_path))
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(lambda year: history.merge_years(table, yearly.where(f"STAT_PROFILE_DATE_YEAR = {year}")), (2014, 2015, 2016)))
    assert rows(history.current_history(table)) == rows(history.agency_dim_history(staging))
