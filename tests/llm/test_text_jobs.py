"""Whole jobs on small odd tables: nulls, ties, repeated rows, clashing columns, no rows."""

import os
from datetime import datetime, timezone

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobcost.llm import (decontamination, language_id, link_trust, main_text, quality_model, quality_rules,
                         simhash, token_files, warc)
from jobcost.operators.graph import connected_components
from tests.conftest import data_dir

LONG = " ".join(f"word{i}" for i in range(3000))
ROWS = [(3, LONG, "a"), (1, LONG + " tail", None), (None, None, "b"), (2, "", "c"), (2, "", "c"),
        (7, "Ünique  words\n only here", "d"), (9, "12 34", None)]
SCHEMA = "doc_id long, text string, hits string"


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_filters_keep_columns_and_take_empty_tables(spark, docs):
    benchmark = spark.createDataFrame([(1, "unique words only here")], "item_id long, text string")
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.where("doc_id = 7").count() == 1   # Ünique is no unique
    assert sorted(r.doc_id for r in quality_rules.keep_good(docs).collect()) == [1, 3]
    none = docs.limit(0)
    for job in (quality_rules.keep_good, simhash.keep_one_of_each,
                lambda d: decontamination.drop_contaminated(d, benchmark)):
        assert job(none).columns == docs.columns and job(none).count() == 0
    assert language_id.identify(docs, language_id.fit(docs.selectExpr("text", "hits lang").limit(0))) \
        .where("lang_pred <> 'und'").count() == 0


def test_a_benchmark_in_parts_gives_the_same_hits(spark, docs, monkeypatch):
    items = [(i, " ".join(f"word{j}" for j in range(100 * i, 100 * i + 20))) for i in range(8)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole = sorted(decontamination.find_passages(docs, benchmark).collect(), key=str)
    monkeypatch.setattr(decontamination, "AUTOMATON_BYTES", 400)
    assert sorted(decontamination.find_passages(docs, benchmark).collect(), key=str) == whole
    assert max(r.n_hit for r in whole) == 160


def test_groups_equal_brute_force(spark, docs):
    base = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").selectExpr("doc_id + 100 doc_id", "text")
    rows = simhash.near_duplicates(docs.select("doc_id", "text").union(base)).collect()
    prints = sorted({r.fingerprint for r in rows})
    root = {p: p for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b) & (1 << 64) - 1 and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and root[a] != root[b]:
                old, new = root[a], root[b]
                root = {p: new if r == old else r for p, r in root.items()}
    lowest = {}
    for r in rows:
        if r.doc_id is not None:
            lowest[root[r.fingerprint]] = min(r.doc_id, lowest.get(root[r.fingerprint], r.doc_id))
    assert all(r.component_id == lowest[root[r.fingerprint]] for r in rows)
    kept = simhash.keep_one_of_each(docs)
    assert kept.count() == len({root[r.fingerprint] for r in rows if r.doc_id is None or r.doc_id < 100})


def test_shard_trees_link_like_one_tree(spark):
    prints = spark.range(3000).selectExpr("id * 7 fingerprint")
    whole = sorted(map(tuple, simhash.group_fingerprints(prints, 1).collect()))
    links = simhash.near_links(prints, 1, shard_size=100)
    assert sorted(map(tuple, connected_components(links).collect())) == whole


def test_a_crowded_block_is_cut_into_smaller_ones(spark, monkeypatch):
    """20,000 made-up fingerprints share their upper half."""
    rng = np.random.default_rng(4)
    low = rng.integers(0, 1 << 32, 10_000)
    values = np.unique(np.concatenate([low, low ^ (1 << rng.integers(0, 32, 10_000))]))
    prints = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    searched = []
    search = simhash._search_trees
    monkeypatch.setattr(simhash, "_search_trees", lambda keyed, radius: searched.append(
        keyed.selectExpr("sum(n)").first()[0] or 0) or search(keyed, radius))
    roots = {r.fingerprint: r.root for r in simhash.group_fingerprints(prints, 3).collect()}
    near = [(int(a), int(b)) for a in values[:300] for b in values[np.bitwise_count(values ^ a) <= 3] if a != b]
    assert near and all(roots[a] == roots[b] for a, b in near)
    assert len(searched) > 1 and sum(searched) < 250 * len(values)


def test_token_files_round_trip(spark, docs, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER), encoding="utf-8") as file:
        text = file.read()
    library = Tokenizer.from_str(text)
    rows = token_files.read_token_files(token_files.write_token_files(docs, scratch, text)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 1, 2, 2, 3, 7, 9]
    start, texts = 0, {r[0]: r[1] for r in ROWS}
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(
        [(5, "http://a/ü b", b"same\r\n\r\n"), (2, None, b"same\r\n\r\n"), (2, None, b"same\r\n\r\n"),
         (3, "x", None), (None, "y", b""), (8, "z", b"WARC/1.1")], "record_id long, url string, payload binary")
    files = warc.write_archives(pages, scratch, datetime(2026, 1, 1, tzinfo=timezone.utc))
    rows = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(files).collect()}
    assert rows == {("5", "revisit", "2", 8, None), ("2", "response", None, 8, b"same\r\n\r\n"),
                    ("3", "response", None, 0, b""), (None, "revisit", "3", 0, None),
                    ("8", "response", None, 8, b"WARC/1.1")}


def test_url_rules_and_trust(spark):
    pages = spark.createDataFrame(
        [(1, "http://WWW.example.com/en/x?y"), (2, "http://example.com/en/"), (3, "https://a.net/es/"),
         (4, "http://good.org/"), (5, "http://bad.org#/"), (6, None), (7, "example.com/en/")], "page_id long, url string")
    links = spark.createDataFrame([("www.example.com", "good.org"), ("bad.org", "a.net")], "src string, dst string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge_urls(pages, links).collect()}
    assert rows == {
        1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 2: ("example.com", "/en/", "example.com/en/", "block"),
        3: ("a.net", "/es/", "net/es/", "block"), 4: ("good.org", "/", None, "allow"), 5: ("bad.org", "", None, "block"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow")}


def test_trust_spreads_until_it_settles(spark):
    chain = [(f"h{i}", f"h{i + 1}") for i in range(15)]
    ring = [("a", "b"), ("b", "a")]
    seeds = spark.createDataFrame([("h15", 0, 1), ("a", 1, 0)], "host string, n_allowed long, n_blocked long")
    found = {r.host: r for r in link_trust.host_standing(spark.createDataFrame(chain + ring, "src string, dst string"),
                                                         seeds).collect()}
    assert found["h0"].distrust == pytest.approx(0.15 * 0.85 ** 15) and found["h0"].trust == 0
    assert found["a"].trust == pytest.approx(0.15 / (1 - 0.85 ** 2), abs=1e-8)


def test_links_without_a_scheme_lead_to_other_hosts(spark):
    html = "<a href='//Other.org/x?u=http://no.org'>x</a> <a href=https://b.org>y</a> <a href='/own//path'>z</a>"
    pages = spark.createDataFrame([("http://a.org/", html)], "url string, html string")
    assert {tuple(r) for r in link_trust.page_links(pages).collect()} == {("a.org", "other.org"), ("a.org", "b.org")}


def test_stored_pages_are_judged_by_their_own_links(spark, scratch):
    link = "<a href='http://bad.net/es/'>x</a>"
    rows = [(1, "http://bad.net/es/", ""), (2, "http://a.org/", ""), (3, "http://b.org/", link), (4, "http://c.org/", "")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r.page_id: r.verdict for r in link_trust.page_verdicts(spark, scratch).collect()}
    assert found == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_shared_notices_are_template(spark):
    page = "<body><div><p>Welcome to us</p></div><div><p>story {}</p></div></body>"
    rows = [(i, "http://h/", page.format(i)) for i in range(4)] + [(None, None, None)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in found} == {*((i, f"story {i}") for i in range(4)), (None, "")}


def test_notices_inside_articles_are_template(spark):
    page = "<body><main><div class=box>Win a prize</div><p>story {}</p><p>the end</p></main></body>"
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(3)]
    rows += [(i, f"http://two/{i}", f"<article><p>long story</p><p>version {i}</p></article>") for i in (3, 4)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in found} == {
        *((i, f"story {i}\nthe end") for i in range(3)), *((i, f"long story\nversion {i}") for i in (3, 4))}


def test_headings_that_articles_share_stay(spark):
    page = "<article><section><h2>Ingredients</h2><p>{0} eggs</p></section><section><h2>Method</h2><p>Bake {0} min</p></section></article>"
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(4)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in found} == {(i, f"Ingredients\n{i} eggs\nMethod\nBake {i} min") for i in range(4)}


def test_pages_without_a_host_share_no_template(spark):
    rows = [(i, None, f"<div><p>hello</p></div><div><p>{i}</p></div>") for i in range(4)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r.page_id, r.text) for r in found} == {(i, f"hello\n{i}") for i in range(4)}


def test_grades_without_labels_keep_all_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality_model.fit_documents(quality_model.graded_documents(docs, none))
    assert quality_model.keep_best(docs, model).count() == len(ROWS)
    assert quality_model.score(docs, model).where("kept").count() == len(ROWS)


def test_grades_are_learned_from_labelled_texts(spark):
    # Made-up texts whose words tell their grade.
    words = {0: "vile nasty rude", 1: "dull weak thin", 2: "clear sound rich"}
    rows = [(i, f"{words[i % 3]} text {i % 7}", 0 if i % 3 == 1 else 1, int(i % 3 == 0)) for i in range(600)]
    all_ = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = all_.where("doc_id < 300").select("doc_id", "quality", "toxic")
    model = quality_model.fit_documents(quality_model.graded_documents(all_.select("doc_id", "text"), labels))
    found = quality_model.score(all_, model).where("doc_id >= 300").collect()
    assert all(r.kept == (r.doc_id % 3 == 2) and round(r.expected_grade) == r.doc_id % 3 for r in found)


def test_copied_pages_keep_their_text(spark):
    page = "<body><div class='{0}'><p>story {0}</p></div></body>"
    rows = [(1, "http://two/a", page.format("x")), (2, "http://two/b", page.format("x")),
            (3, "http://same/", page.format("y")), (3, "http://same/", page.format("y")),
            *((i, f"http://half/{i}", page.format("z" if i > 5 else i)) for i in range(4, 8))]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "story x"), (2, "story x"), (3, "story y"), (3, "story y"),
        (4, "story 4"), (5, "story 5"), (6, "story z"), (7, "story z")]


def test_held_out_languages(spark):
    tables = data_dir("sf0.01")
    known = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, tables).join(known, "doc_id").where("held_out and lang_pred <> 'und'")
    assert found.where("lang = lang_pred").count() > 0.95 * found.count()


def test_pipeline_runs_to_the_end(spark):
    rows = corpus_pipeline.run(spark, data_dir("sf0.001"))
    assert rows.count() > 0 and rows.where("ids_sha256 is null").count() == 0
