"""Quality scores, page texts and nearest neighbours."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from lendlens.llm import nearest, quality, wrappers


def test_quality_on_held_out_texts(spark):
    # Made-up texts: good ones are plain words, bad ones end in junk or repeat a word.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(200)]
    rows = []
    for i in range(600):
        text, good = rng.choices(words, k=rng.randint(20, 80)), i % 3 > 0
        rows.append((i, " ".join(text if good else [w + "&&&" for w in text] if i % 2 else text[:1] * 60), int(good)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(documents, documents.where(~quality.held_out("doc_id")).select("doc_id", "quality"))
    odd = spark.createDataFrame([(-1, None, 0), (-2, "", 0)], documents.schema)
    scored = documents.where(quality.held_out("doc_id")).union(odd).withColumn("score", quality.quality_score(model, "text")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    known = [r for r in scored if r.doc_id >= 0]
    assert np.mean([(r.score > 0.5) == bool(r.quality) for r in known]) > 0.95


def test_article_is_found_without_its_surroundings(spark):
    def page(i: int, body: str) -> str:
        return (
            f"<html><head><title>t{i}</title><script>var a='</p>';</script></head><body><div class=top>My site</div>"
            f"<div class='side-bar menu'>m{i}</div><div id=main>{body}</div><div class=comments>c{i}</div><div>All rights reserved</div>"
        )

    bodies = {i: f"<p>Text {i} &amp; more<br>of   it<p><b>Second {i * 7}</b><form>no</form><ul><li>one<li>two</ul>" for i in range(6)}
    rows = [(i, "http://a.example/x", page(i, b)) for i, b in bodies.items()] + [(6, None, "<article><h1>T</h1>x <![if y]>z</article><footer>f"), (7, "http://b.example", None), (8, None, "")]
    got = {r.page_id: r.main_text for r in wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = {i: f"Text {i} & more of it\nSecond {i * 7}\none\ntwo" for i in bodies}
    assert got == {**want, 6: "T\nx z", 7: "", 8: ""}


def test_article_keeps_its_headings_and_sections(spark):
    def long(i: int) -> str:
        return f"Long text {i} " * 30

    def bodies(i: int) -> dict[str, tuple[str, str]]:
        body = long(i).strip()
        return {
            "heading": (f"<article><h1>Title {i}</h1><div>{body}</div></article>", f"Title {i}\n{body}"),
            "sections": (f"<div><section>{body}</section><section>Short {i}</section></div>", f"{body}\nShort {i}"),
            "table": (f"<main><p>Before {i}<table><tr><td>{body}</table><p>After {i}</main>", f"Before {i}\n{body}\nAfter {i}"),
            "more": ("<div>" + "".join(f"<div>Part {i} {n}</div>" for n in range(i + 1)) + "</div>", "\n".join(f"Part {i} {n}" for n in range(i + 1))),
            "apart": (f"<h1>Title {i}</h1><div>{body}</div>", f"Title {i}\n{body}"),
        }

    rows, want = [], {}
    for i in range(4):
        for name, (body, text) in bodies(i).items():
            page = f"<body><div>My site</div>{body}<div>All rights reserved</div></body>"
            rows += [(f"{name}{i}", f"http://{name}.example/{i}", page), (f"{name}{i} alone", None, f"<body>{body}</body>")]
            want |= {f"{name}{i}": text, f"{name}{i} alone": text}
    got = wrappers.extract_main_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in got} == want


def test_neighbours_by_brute_force(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(900, 8)).astype(np.float32)
    points[100:160] = points[100]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (903, [None] + [1.0] * 7), (904, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for r in nearest.nearest_neighbours(table, table.where(F.col("vec_id") % 50 == 0)).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 900, 50))
    exact, hits = points.astype(np.float64), 0
    for query, found in got.items():
        far = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        far[query] = np.inf
        want = np.lexsort((np.arange(900), far))[:10]
        hits += len({v for v, _ in found} & set(want.tolist()))
        assert all(abs(far[v] - s) < 1e-12 for v, s in found)
    assert [v for v, _ in got[100]] == list(range(101, 111))
    assert hits >= 0.95 * 10 * len(got)
    assert nearest.nearest_neighbours(table.limit(0), table).count() == 0


def test_queries_are_not_sent_to_all_tasks(spark, monkeypatch, capsys):
    """Every shard gets all queries, so their copies outgrow what one process can hold, however small the table seems."""
    monkeypatch.setattr(nearest, "VECTORS_PER_SHARD", 100)
    points = np.random.default_rng(8).normal(size=(1000, 6))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, table.where(F.col("vec_id") % 100 == 0))
    rows = found.collect()
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    for query in range(0, 1000, 100):
        far = ((points - points[query]) ** 2).sum(1)
        assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == query] == np.argsort(far)[1:11].tolist()
