"""Single texts and pages against brute force; all inputs are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from xxhash import xxh64_intdigest

from jobcost.llm import bpe, decontamination, language_id, main_text, quality_model, quality_rules, simhash


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairEncoding.from_text(bpe.read_vocabulary())


def test_bpe_equals_tiktoken_and_round_trips(codec):
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=codec.ranks, special_tokens={})
    random.seed(3)
    texts = ["", " ", "a  b", "\n \n x", "a" * 5000, "x\u3000 y\x1c z\x85  q", "\0 \0", "a\n\nb\n\n", "a\n\n\nb", " " * 999 + "x", "漢字かな\0 é", "it's  1,000\tdays"]
    texts += ["".join(random.choices("aabeinorst  \n'0é漢", k=random.randint(1, 60))) for _ in range(3000)]
    cache = bpe.WordCache(lambda words: list(map(codec.encode, words)), size=500)
    for some in (texts[i:i + 50] for i in range(0, len(texts), 50)):
        ids = cache.ids(pa.array([*some, None]))
        assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == [*map(library.encode_ordinary, some), []]
        assert codec.decode(ids).to_pylist() == [*map(str.encode, some), b""]
        assert codec.decode(ids[7:9]).to_pylist() == [t.encode() for t in some[7:9]]
    assert codec.decode(cache.ids(pa.array(["", None]))).to_pylist() == [b"", b""]


def test_repeated_words_equal_brute_force():
    random.seed(5)
    for _ in range(300):
        words = random.choices("abc", k=random.randint(0, 40))
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        hit = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert quality_rules.Text(" ".join(words)).n_repeat_words == len(hit)
    t = quality_rules.Text("a\n \na\n a\nb <x>")
    assert (t.n_dup_lines, t.n_symbols, t.word_chars, len(t.words)) == (1, 2, 7, 5)
    assert quality_rules.Text(None).n_repeat_words == 0


def test_capitals_are_compared_with_letters_of_all_scripts():
    shouts = lambda text: quality_rules.shouts(quality_rules.Text(text))
    for text in ("Страны NATO провели встречу", "قال NATO إن الاجتماع", "NATO 회원국들이 회의를 열었다", "Οι χώρες του NATO", "Ab", "12", None):
        assert not shouts(text)
    assert shouts("BUY now NOW") and shouts("КУПИТЕ СЕЙЧАС NOW или") and shouts("ÄÖÜ é")


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("A b c d\x0be", "one two", "x x x x x"):
        words = text.lower().split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_bk_tree_finds_all_near_values():
    random.seed(7)
    values = [random.getrandbits(12) for _ in range(300)]
    tree = simhash.BKTree()
    for v in values:
        tree.add(v)
    for q in range(0, 4096, 97):
        assert sorted(tree.near(q, 2)) == sorted(v for v in values if (v ^ q).bit_count() <= 2)


def test_benchmark_hits_equal_brute_force():
    random.seed(9)
    words = lambda n: " ".join(random.choices(["a", "B", "é1", "d-d"], k=n))
    items = [(str(i), words(random.choice([3, 14]))) for i in range(5)] + [("none", None), ("dots", "...")]
    passages = decontamination.Passages(items)
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for _ in range(200):
        text = words(random.randint(0, 60)) + " " + random.choice(items[:5])[1]
        own, hit, found = split(text), set(), set()
        for item, other in items:
            w = split(other)
            for window in [w[i:i + 13] for i in range(max(1, len(w) - 12))] if w else []:
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        report = decontamination.scan(text, passages)
        assert (report.n_words, report.words, report.items) == (len(own), sorted(hit), sorted(found))
        spans = decontamination.hit_spans(text, report.words)
        assert [w for s in spans for w in split(text[s["start"]:s["end"]])] == [own[i] for i in sorted(hit)]


def test_main_text_leaves_out_everything_else():
    html = ("<html><head><title>T</title><script>var a='</p>'</script></head><body class='x'><nav>menu</nav>"
            "<div class='cookie-notice'>ok?</div><article><header><h1>A &amp; B</h1></header><p>one\n <b>two"
            "<br>three<p>caf&eacute; &lt;p&gt;<form>mail</form><div id=comments><p>nice</p></div><p>end"
            "</article><aside>more</aside><footer>(c)</footer>")
    assert main_text.main_text(html, set()) == "A & B\none two three\ncafé <p>\nend"
    assert main_text.main_text(None, set()) == main_text.main_text("<p>", set()) == ""


def test_names_of_wrappers_and_articles_do_not_drop_main_text():
    text = lambda html: main_text.main_text(html, set())
    page = ("<div class='{}'><article class='no-sidebar share'><header class='entry-header'><h1>Title</h1></header>"
            "<p>a long story</p></article><div class=sidebar>more</div></div>")
    assert text(page.format("content-with-sidebar")) == text(page.format("side header")) == "Title\na long story"
    assert text("<div class='has-sidebar'><p>story</p><div class='page-header'>site</div></div>") == "story"
    assert text("<main><div id=side><article>a story</article></div><div id=comments><article>nice</article></div>"
                "</main>") == "a story"
    assert text("<article>a story<article class=comment>nice</article></article>") == "a story"


def test_classes_nest_from_the_page_inwards():
    classes = [["body/div", "body/div>Hello"], ["body"], ["gone", "gone/p>text", "away/p"], ["body>alone"]]
    assert main_text.nest_classes(classes) == {"", "body", "body/div", "body/div>Hello", "gone"}


def test_language_of_texts_without_letters_is_unknown():
    model = language_id.Model(["de", "en"], np.zeros((1 << language_id.BUCKET_BITS, 2), np.float32))
    assert language_id.predict("½ ² ①", model) == ("und", 0.0)
    assert language_id.predict("12 !?", model) == language_id.predict(None, model) == ("und", 0.0)
    assert language_id.predict("x", model) == ("de", 0.5)


def test_ordinal_model_orders_grades():
    random.seed(11)
    mark = ["bad", "poor", "good"]
    grades = np.array([random.randrange(3) for _ in range(900)])
    texts = [quality_model.features(" ".join([mark[g], *random.choices("abcdefgh", k=12)])) for g in grades]
    model = quality_model.fit(texts[:600], grades[:600])
    tails = np.array([model.tail(t) for t in texts[600:]])
    assert (tails[:, 0] >= tails[:, 1]).all()
    assert ((tails > 0.5).sum(axis=1) == grades[600:]).mean() > 0.95
    assert quality_model.fit([], np.zeros(0, int)).tail(texts[0])[-1] > 0.5


@pytest.mark.parametrize("html,text", [
    ("<p>a</p><svg-icon name=x></svg-icon><title-card>b</title-card><p>c <svg/> d</p>", "a\nb\nc d"),
    ("<div class=search-and-rescue>a</div><section class='side-effects no-sidebar'>b</section>", "a\nb"),
    ("<div class='cookie-notice'>a</div><div id=siteFooter>b</div><div class='x main-nav'>c</div>d", "d"),
    ("<p class='advert'>a</p><p class='cookie-notice'>b</p><p class=intro>c</p><h2 class=ad>d</h2>e", "c\ne"),
    ("<p>a <button class=x>Buy <b>now</b></button> b</p><button>c", "a b\nc"),
    ("<svg width=1><title>x</title></svg><titles>a</titles>", "a"),
])
def test_only_known_elements_and_names_are_left_out(html, text):
    assert main_text.main_text(html, set()) == text
