"""Page types, click paths, checkout attribution and shared audiences against brute force."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from compare import duckdb_rows
from logs import line
from sessionlens.operators import attribution, paths
from sessionlens.operators.templates import page_templates
from sessionlens.plans import pages
from sessionlens.plans import plain_sql as sql


def plain_templates(urls, limit):
    """Every distinct page with its template, by walking down one piece at a time."""
    found, walk = {}, []
    for page in {url.split("?")[0].split("#")[0] for url in urls}:
        scheme, mark, rest = page.partition("://")
        host, slash, path = rest.partition("/")
        if mark and slash:
            walk.append((page, scheme + mark + host, path.split("/")))
        else:
            found[page] = page
    while walk:
        ways = {}
        for _, known, pieces in walk:
            ways.setdefault(known, set()).update(pieces[:1] if pieces[0] else [])
        step = [(page, known + "/" + ("*" if pieces[0] and len(ways[known]) > limit else pieces[0]), pieces[1:]) for page, known, pieces in walk]
        found |= {page: known for page, known, pieces in step if not pieces}
        walk = [one for one in step if one[2]]
    return found


def test_templates(spark):
    rng = random.Random(4)
    urls = ["/", "-", "http://a", "http://a?x=/1/2", "http://a/", "http://a//", "x://b/c://d/e", "http://a/*/1", "http://a/line\nbreak/1", None]
    for _ in range(400):
        pieces = [rng.choice(["", "p", "q", "é", str(rng.randrange(9)), f"n{rng.randrange(99)}"]) for _ in range(rng.randrange(1, 5))]
        urls.append(rng.choice(["http://a/", "https://a:443/"]) + "/".join(pieces) + rng.choice(["", "", "?q", "#f", "/"]))
    for limit in (1, 3, 20):
        rows = page_templates(spark.createDataFrame([(url,) for url in urls], "url string").repartition(3), limit=limit).collect()
        assert len(rows) == len({row["page"] for row in rows})
        assert {row["page"]: row["template"] for row in rows} == plain_templates([url for url in urls if url is not None], limit)


def subsequences(visits, longest):
    return {part for size in range(1, longest + 1) for part in itertools.combinations(visits, size)}


@settings(max_examples=300, deadline=None)
@given(st.text("abcd", max_size=14), st.text("abcd", max_size=3), st.text("abcd", max_size=3), st.integers(1, 4))
def test_shortened_sessions_hold_the_same_paths(visits, before, after, longest):
    rest = "".join(paths.shortened(visits, longest))
    assert subsequences(before + rest + after, longest) == subsequences(before + visits + after, longest)


def test_long_sessions_get_short():
    assert len(paths.shortened("abc" * 10_000, 6)) < 60
    assert paths.shortened("aab", 9) == ["a", "a", "b"]


def write_visits(spark, folder, sessions):
    """A log in which each client makes one session of the given pages, some seconds apart."""
    rows = []
    for client, visits in enumerate(sessions):
        for n, page in enumerate(visits):
            time = f"2024-01-01T00:{n * 7 // 60:02d}:{n * 7 % 60:02d}.000000Z"
            rows.append(("f.log", len(rows), line(time, f"10.0.0.{client}:1", f"http://shop/{page}?x={client}")))
    spark.createDataFrame(rows, "log_file string, line_no bigint, value string").write.parquet(f"{folder}/lb_log_lines.parquet")


def test_frequent_click_paths(spark, tmp_path):
    """Sessions cross several time slices and are long enough to be shortened; one visits pages over and over."""
    rng = random.Random(2)
    sessions = [[rng.choice("abcdef") for _ in range(rng.randrange(1, 8))] for _ in range(60)] + [list("abcdeffa" * 12)]
    write_visits(spark, str(tmp_path), sessions)
    found = {row["path"]: (row["pages"], row["sessions"]) for row in pages.frequent_click_paths(spark, str(tmp_path), 7).collect()}
    held = Counter()
    for visits in sessions:
        steps = [page for page, _ in itertools.groupby(visits)]
        held.update(part for part in subsequences(steps[:40], 4) if len(part) > 1)
    want = {" ".join(f"http://shop/{page}" for page in part): (len(part), count) for part, count in held.items() if 100 * count >= 7 * len(sessions)}
    assert {path: figures for path, figures in found.items() if figures[0] <= 4} == want and len(want) > 20


def plain_chance(steps, removed=None):
    """The chance of success by solving the chain's equations, with the steps to one page failing."""
    out = Counter()
    for source, _, _, count in steps:
        out[source] += count
    place = {page: n for n, page in enumerate(out)}
    chain, success = np.eye(len(place)), np.zeros(len(place))
    for source, target, end, count in steps:
        if end == attribution.SUCCESS:
            success[place[source]] += count / out[source]
        elif end is None and target != removed:
            chain[place[source], place[target]] -= count / out[source]
    return np.linalg.solve(chain, success)[place[None]]


def test_checkout_attribution(spark, tmp_path):
    rng = random.Random(3)
    sessions = [rng.choices(["a", "b", "c", "start", "checkout"], [4, 3, 2, 2, 1], k=rng.randrange(1, 30)) for _ in range(80)]
    write_visits(spark, str(tmp_path), sessions)
    steps, visits, succeeded = Counter(), Counter(), 0
    for session in sessions:
        path = list(itertools.takewhile(lambda page: page != "checkout", session))
        succeeded += len(path) < len(session)
        visits.update(set(path))
        steps.update((source, target, None) for source, target in zip([None, *path], path))
        steps[path[-1] if path else None, None, attribution.SUCCESS if len(path) < len(session) else attribution.FAILURE] += 1
    steps = [(*step, count) for step, count in steps.items()]
    chance = plain_chance(steps)
    assert chance == pytest.approx(succeeded / len(sessions))
    found = {row["template"]: row for row in pages.checkout_attribution(spark, str(tmp_path)).collect()}
    assert {page: found[f"http://shop/{page}"]["sessions"] for page in visits} == visits and len(found) == len(visits)
    for page in visits:
        effect = 1 - plain_chance(steps, page) / chance
        row = found[f"http://shop/{page}"]
        assert row["removal_effect"] == pytest.approx(effect, abs=2e-9)
        assert row["lost_checkouts"] == pytest.approx(effect * succeeded, abs=1e-6)


def test_lines_are_not_parsed_again_for_the_effects(spark, tmp_path):
    write_visits(spark, str(tmp_path), ["ab", "b"])
    assert not [path for path in pages.checkout_attribution(spark, str(tmp_path)).inputFiles() if "lb_log_lines" in path]


def test_no_checkouts(spark, tmp_path):
    write_visits(spark, str(tmp_path), ["ab", "b"])
    rows = pages.checkout_attribution(spark, str(tmp_path)).collect()
    assert sorted(row["sessions"] for row in rows) == [1, 2]
    assert all(row["removal_effect"] is None and row["lost_checkouts"] is None for row in rows)


def test_audience_overlap(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    _, exact = duckdb_rows(folder, sql.AUDIENCE_OVERLAP_SQL)
    found = {(row[0], row[1]): row[2:] for row in pages.audience_overlap(spark, folder).collect()}
    assert found.keys() == {(row[0], row[1]) for row in exact}
    for a, b, either, both in exact:
        assert abs(found[a, b][0] - either) <= 0.03 * either and abs(found[a, b][1] - both) <= 0.03 * either


def test_overlap_of_large_audiences(spark):
    """More clients than a sketch can hold, so that it has to estimate."""
    frame = spark.range(600_000).selectExpr("cast(id AS string) AS client", "id < 400000 AS a", "id >= 300000 AS b")
    a, b = (f"theta_sketch_agg(CASE WHEN {side} THEN client END, {pages.SKETCH_SIZE})" for side in "ab")
    either, both = frame.selectExpr(
        f"theta_sketch_estimate(theta_union({a}, {b}, {pages.SKETCH_SIZE}))", f"theta_sketch_estimate(theta_intersection({a}, {b}))"
    ).first()
    assert abs(either - 600_000) < 18_000 and abs(both - 100_000) < 18_000 and both != 100_000
