"""Connected components against union-find; sketches against exact answers."""

from __future__ import annotations

import math
import os

import pytest

import duckdb
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.operators.graph import connected_components
from ledgerline.plans.sql import reference_sql
from tests.compare import duckdb_rows
from tests.conftest import data_root


@pytest.fixture(params=["sf0.01", "odd"])
def table_dir(request):
    """The sample tables and the copy with extra nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), request.param)


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_match_union_find_on_a_long_chain_and_a_star(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    star = [("hub", f"s{i:02d}") for i in range(30)]
    loops = [("solo", "solo"), ("b", "a"), ("c", "b")]
    edges = chain + star + loops
    got = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = _union_find(edges)
    assert got == {n: min(k for k, v in want.items() if v == want[n]) for n in want}


def test_components_of_a_long_chain_with_its_smallest_ids_at_the_ends(spark):
    ids = [0, *range(2, 500), 1]
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long")
    assert {r["label"] for r in connected_components(chain).collect()} == {0}


def test_identity_clusters_match_union_find(spark, table_dir):
    customers = jobs.clean_customers(spark, table_dir).collect()
    edges = []
    for r in customers:
        cid = "0" + r["customer_id"]
        edges.append((cid, cid))
        if r["email"] is not None:
            edges.append((cid, "1e:" + r["email"]))
        if r["full_name"] is not None and r["city"] is not None:
            edges.append((cid, "1n:" + r["full_name"] + "\u0000" + r["city"]))
    roots = _union_find(edges)
    members = {}
    for node, root in roots.items():
        if node.startswith("0"):
            members.setdefault(root, []).append(node[1:])
    want = {}
    for ids in members.values():
        for c in ids:
            want[c] = (min(ids), len(ids))
    got = {
        r["customer_id"]: (r["cluster_id"], r["cluster_size"])
        for r in jobs.customer_identity_clusters(spark, table_dir).collect()
    }
    assert got == want
    assert max(size for _, size in want.values()) > 1


def test_fraud_components_cover_every_fraud_customer(spark, table_dir):
    result = jobs.fraud_merchant_components(spark, table_dir)
    staged = jobs.clean_transactions(spark, table_dir).filter(
        F.col("is_fraud") & F.col("customer_id").isNotNull() & F.col("merchant_name").isNotNull()
    )
    assert result.count() == staged.select("customer_id").distinct().count()
    per_component = result.groupBy("component_id").agg(F.sum("fraud_rows").alias("s"), F.first("fraud_rows").alias("f"))
    total_rows = per_component.agg(F.sum("f")).first()[0]
    assert total_rows == staged.count()


def test_approx_distinct_within_five_percent(spark, table_dir):
    approx = {r["year_month"]: r["approx_customers"] for r in jobs.approx_monthly_unique_customers(spark, table_dir).collect()}
    exact = {r["year_month"]: r["unique_customers"] for r in jobs.monthly_trends(spark, table_dir).collect()}
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        bound = 5 if n < 100 else 0.05 * n
        assert abs(approx[month] - n) <= bound


def _rank_ok(values, target, p):
    """True when target occurs in values and one of its ranks is within 1% of ceil(p*n)."""
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == target]
    goal = math.ceil(p * n)
    return bool(ranks) and min(abs(r - goal) for r in ranks) <= 0.01 * n


def test_approx_quantiles_within_rank_error(spark, table_dir):
    staged = duckdb_rows(table_dir, reference_sql("clean_transactions"))
    result = jobs.approx_amount_quantiles(spark, table_dir).collect()
    for row in result:
        cat = row["merchant_category"]
        mask = staged["amount"].notna() & (staged["merchant_category"].isna() if cat is None else staged["merchant_category"] == cat)
        values = sorted(float(v) for v in staged.loc[mask, "amount"])
        assert row["amounts"] == len(values)
        for name, p in (("p01", 0.01), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            assert _rank_ok(values, float(row[name]), p), (cat, name)


def test_heavy_hitters_exact_threshold(spark, table_dir):
    con = duckdb.connect()
    staged = duckdb_rows(table_dir, reference_sql("clean_transactions"))
    con.register("s", staged)
    n = con.execute("select count(*) from s where merchant_name is not null").fetchone()[0]
    counts = dict(con.execute("select merchant_name, count(*) from s where merchant_name is not null group by 1").fetchall())
    got = {r["merchant_name"]: r["approx_transactions"] for r in jobs.heavy_hitter_merchants(spark, table_dir).collect()}
    for name, c in counts.items():
        if c >= 0.005 * n:
            assert name in got
        if c < 0.004 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.001 * n


def test_stratified_sample_is_repeatable_and_sized(spark, table_dir):
    first = jobs.stratified_transaction_sample(spark, table_dir)
    second = jobs.stratified_transaction_sample(spark, table_dir)
    key = ["transaction_id", "status"]
    rows = spark.read.parquet(os.path.join(table_dir, "bank_transactions.parquet")).count()
    assert 0.5 * rows < 100 * first.count() < 1.5 * rows
    assert first.drop("stratum_rows").exceptAll(jobs.clean_transactions(spark, table_dir)).isEmpty()
    assert sorted(map(tuple, first.select(key).collect())) == sorted(map(tuple, second.select(key).collect()))
    sizes = {r["merchant_category"]: r["stratum_rows"] for r in first.select("merchant_category", "stratum_rows").distinct().collect()}
    staged = jobs.clean_transactions(spark, table_dir)
    exact = {r["merchant_category"]: r["count"] for r in staged.groupBy("merchant_category").count().collect()}
    for cat, rows in sizes.items():
        assert rows == exact[cat]


def test_fraud_components_match_union_find(spark, table_dir):
    staged = jobs.clean_transactions(spark, table_dir).filter(
        F.col("is_fraud") & F.col("customer_id").isNotNull() & F.col("merchant_name").isNotNull()
    ).select("customer_id", "merchant_name").collect()
    edges = [("0" + r["customer_id"], "1m:" + r["merchant_name"]) for r in staged]
    roots = _union_find(edges)
    groups = {}
    for node, root in roots.items():
        groups.setdefault(root, []).append(node)
    rows_per_customer = {}
    for r in staged:
        rows_per_customer[r["customer_id"]] = rows_per_customer.get(r["customer_id"], 0) + 1
    want = {}
    for nodes in groups.values():
        customers = sorted(n[1:] for n in nodes if n.startswith("0"))
        merchants = [n for n in nodes if n.startswith("1")]
        fraud_rows = sum(rows_per_customer[c] for c in customers)
        for c in customers:
            want[c] = (customers[0], len(customers), len(merchants), fraud_rows)
    got = {
        r["customer_id"]: (r["component_id"], r["component_customers"], r["component_merchants"], r["fraud_rows"])
        for r in jobs.fraud_merchant_components(spark, table_dir).collect()
    }
    assert got == want


def test_approx_segment_quartiles_within_rank_error(spark, table_dir):
    segments = jobs.customer_segments(spark, table_dir).select("customer_segment", "total_spend").collect()
    by_segment = {}
    for r in segments:
        if r["total_spend"] is not None:
            by_segment.setdefault(r["customer_segment"], []).append(float(r["total_spend"]))
    result = jobs.approx_segment_median_spend(spark, table_dir).collect()
    assert {r["customer_segment"] for r in result} == set(by_segment)
    for row in result:
        values = sorted(by_segment[row["customer_segment"]])
        assert row["customers"] == len(values)
        for name, p in (("approx_q1", 0.25), ("approx_median", 0.5), ("approx_q3", 0.75)):
            assert _rank_ok(values, float(row[name]), p), (row["customer_segment"], name)
