import math

import pytest

from arledger.plans import analytics as jobs
from tests.oracle import duck_rows


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_payers_per_country_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(duck_rows(root, """
        select c.country, count(distinct p.customerid) from payment_master p
        join customer_master c on p.customerid = c.customer_id group by 1"""))
    got = {r.country: r.approx_payers for r in jobs.approx_payers_per_country(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_delay_quantiles_within_rank_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    values = {}
    for region, d in duck_rows(root, """
            select c.region, p.inv_age - p.term_days from payment_master p
            join customer_master c on p.customerid = c.customer_id
            where p.inv_age - p.term_days is not null"""):
        values.setdefault(region, []).append(d)
    got = {r.region: r for r in jobs.approx_delay_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for region, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[region].n == n
        for q, est in ((0.5, got[region].p50), (0.9, got[region].p90), (0.99, got[region].p99)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert vs[lo - 1] <= est <= vs[hi - 1]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_top_late_customers_meets_heavy_hitter_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(duck_rows(root, """
        select customerid, count(*) from payment_master
        where inv_age > term_days and customerid is not null group by 1"""))
    total = sum(exact.values())
    got = {r.customerid: r.approx_late for r in jobs.approx_top_late_customers(spark, root).collect()}
    for cid, c in exact.items():
        if c > 0.01 * total:
            assert cid in got
        if c < 0.005 * total:
            assert cid not in got
    for cid, est in got.items():
        assert abs(est - exact[cid]) <= 0.001 * total


def test_sampled_late_share(spark, sf01):
    exact = {r: (n, s) for r, n, s in duck_rows(sf01, """
        select c.region, count(*), avg(case when p.inv_age > p.term_days then 1.0 else 0 end)
        from payment_master p join customer_master c on p.customerid = c.customer_id
        group by 1""")}
    got = jobs.sampled_late_share(spark, sf01).collect()
    for r in got:
        assert r.region in exact and 0 < r.sampled_rows <= exact[r.region][0]
        assert 0.0 <= r.late_share_est <= 1.0
        if exact[r.region][0] >= 100_000:
            assert abs(r.late_share_est - exact[r.region][1]) <= 0.02
    again = jobs.sampled_late_share(spark, sf01).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, again), key=str)


def _clusters_brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = {}
    for cid, name in rows:
        parent.setdefault(cid, cid)
        if name is not None:
            by_name.setdefault(name.strip().upper(), []).append(cid)
    for ids in by_name.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for cid in parent:
        comps.setdefault(find(cid), []).append(cid)
    return {cid: (min(m), len(m)) for m in comps.values() for cid in m}


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_name_clusters_match_union_find(spark, request, which):
    root = request.getfixturevalue(which)
    rows = duck_rows(root, "select customer_id, customer_name from customer_master")
    want = _clusters_brute_force(rows)
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in jobs.customer_name_clusters(spark, root).collect()}
    assert got == want


def test_name_clusters_follow_chains(spark):
    # made-up names: 1-2 share "A", 2-3 share " b ", 4 is alone, 5 has no name
    rows = [(3, "B"), (1, "A"), (2, "a "), (2, " b "), (4, "C"), (5, None)]
    df = spark.createDataFrame(rows, "customer_id BIGINT, customer_name STRING")
    from arledger.operators.clusters import name_clusters
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in name_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_name_clusters_long_chain(spark):
    # made-up chain: id i shares a name with id i+1, 40 links long, listed in shuffled order
    import random
    rows = [(i, f"n{i}") for i in range(41)] + [(i + 1, f"n{i}") for i in range(40)]
    random.Random(5).shuffle(rows)
    df = spark.createDataFrame(rows, "customer_id BIGINT, customer_name STRING")
    from arledger.operators.clusters import name_clusters
    got = {(r.cluster_id, r.cluster_size) for r in name_clusters(df, max_rounds=12).collect()}
    assert got == {(0, 41)}
