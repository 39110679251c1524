"""Release measures on small chapters with known results (made-up data), and sketches against exact counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from tankobon.functions.times import epoch_seconds
from tankobon.operators import influence, releases
from tankobon.plans import release_jobs
from tankobon.sources.tables import load

from docs import docs as table


def _chapter(n, title, published, group=None, fetched="2025-03-01T00:00:00Z", version=1):
    return {"_id": f"d{n}", "id": f"c{n}", "mangaId": title, "fetched_at": fetched,
            "attributes": {"publishAt": published, "version": version},
            "relationships": [{"type": "scanlation_group", "id": group}]}


def test_chapters_take_the_snapshot_before_them(spark):
    def snapshot(_id, at, follows):
        return {"_id": _id, "mangaId": "t", "snapshotTime": at, "statistics": {"follows": follows}}
    day = 86_400
    stats = table(spark, "stat_snapshots", [
        snapshot("a", f"{day}.9999999996", 1), snapshot("b", f"{2 * day}", None), snapshot("c", f"{2 * day}", 3),
        snapshot("d", f"{9 * day + 60}", 4), snapshot("zero", "0", 9), snapshot("junk", "NaN", 9),
        {"_id": "x", "mangaId": "t", "snapshotTime": f"{day}"}])
    chapters = table(spark, "chapter_docs", [
        _chapter(1, "t", "1970-01-01T23:59:59Z"), _chapter(2, "t", "1970-01-02T00:00:00.999998Z"),
        _chapter(3, "t", "1970-01-02T00:00:00.999999Z"), _chapter(4, "t", "1970-01-03"), _chapter(5, "t", "1970-01-10T00:00:59Z"),
        _chapter(6, "t", "1970-01-10T00:01:00Z"), _chapter(7, "other", "1970-01-10"), _chapter(8, "t", "soon"),
        _chapter(6, "t", "2020-01-01", version=None) | {"_id": "z"}])
    found = {r.chapter_id: r.follows for r in releases.popularity_at_release(chapters, stats).collect()}
    assert found == {"c1": None, "c2": None, "c3": 1, "c4": 3, "c5": 3, "c6": 4, "c7": None}


def test_epoch_texts_are_cut_to_microseconds(spark):
    texts = ["1.9999999996", "1.75E9", "1.7500000019999999E9", "-1.5", ".5", "5.", "NaN", "1e400", None]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
             .select(F.unix_micros(epoch_seconds("t"))).collect()]
    assert found == [1_999_999, 1_750_000_000_000_000, 1_750_000_001_999_999, -1_500_000, 500_000, 5_000_000, None, None, None]


def test_reach_is_near_exact_counts_and_days_can_be_added(spark, tiny, sf001, tmp_path):
    chapters = load(spark, sf001, "chapter_docs")
    days = releases.group_release_days(chapters).distinct().collect()
    titles = defaultdict(list)
    for r in days:
        titles[r.group_id].append((r.day, r.manga_id))
    found = {(r.group_id, r.day): r.titles for r in release_jobs.group_yearly_reach(spark, sf001).collect()}
    assert found.keys() == {(r.group_id, r.day) for r in days}
    off = []
    for (group, day), n in found.items():
        exact = len({m for d, m in titles[group] if day - dt.timedelta(364) <= d <= day})
        assert abs(n - exact) <= max(2, 0.15 * exact)
        off.append(abs(n - exact) > max(1, 0.05 * exact))
    assert sum(off) <= 0.05 * len(off)

    early = F.col("attributes.publishAt") < "2024"
    table_ = f"{tmp_path}/sketches"
    release_jobs.add_release_days(chapters.filter(early), table_)
    before = {tuple(r) for r in releases.group_reach(spark.read.parquet(table_)).collect()}
    release_jobs.add_release_days(chapters.filter(~early), table_)
    after = {tuple(r) for r in releases.group_reach(spark.read.parquet(table_)).collect()}
    assert before and before <= after and {(g, d): n for g, d, n in after} == found


def test_pauses_are_judged_by_the_usual_gap(spark):
    days = ["2025-01-01", "2025-01-03", "2025-01-05", "2025-01-12", "2025-01-14", "2026-01-01"]
    chapters = table(spark, "chapter_docs", [_chapter(i, "t", d) for i, d in enumerate(days)] + [
        _chapter(9, "t", "2025-01-03T10:00:00Z"), _chapter(10, "single", "2025-01-01"), _chapter(11, " ", "2025-01-01")])
    day = dt.date
    assert sorted(tuple(r) for r in releases.release_hiatuses(chapters).collect()) == [
        ("t", day(2025, 1, 5), day(2025, 1, 12), 7, 2.0), ("t", day(2025, 1, 14), None, 46, 2.0)]


def _endless_reader(titles, links, follow=0.85):
    out = defaultdict(list)
    for a, b in links:
        out[a].append(b)
    score = {t: 1 / len(titles) for t in titles}
    for _ in range(400):
        loose = sum(s * (1 - follow if out[t] else 1) for t, s in score.items())
        fresh = {t: loose / len(titles) for t in titles}
        for t, s in score.items():
            for b in out[t]:
                fresh[b] += follow * s / len(out[t])
        score = fresh
    return score


def test_influence_equals_a_plain_walk(spark, sf001):
    import random
    random.seed(3)
    links = {(random.randrange(60), int(60 * random.random() ** 2)) for _ in range(150)} | {(70, 71), (71, 70), (72, 71)}
    links = {(a, b) for a, b in links if a != b}
    titles = {*range(65), *[t for link in links for t in link]}
    want = _endless_reader(titles, links)
    found = influence.influence(spark.range(65).toDF("manga_id"), spark.createDataFrame(sorted(links), "source long, target long"))
    rows = {r.manga_id: r for r in found.collect()}
    assert rows.keys() == titles and abs(sum(r.score for r in rows.values()) - 1) < 1e-9
    assert all(abs(rows[t].score / want[t] - 1) < 1e-4 for t in titles)
    assert all(rows[t].recommended_by == sum(b == t for _, b in links) for t in titles)
    nothing = spark.createDataFrame([], "source long, target long")
    assert [r.score for r in influence.influence(spark.range(4).toDF("manga_id"), nothing).collect()] == [0.25] * 4
