"""Jobs over the stored tables with nulls and repeated rows, against plain recomputations."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import tiktoken
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from jobcost.llm import bpe, decontamination, quality_rules, simhash, token_files, warc
from tests.conftest import data_dir

UPPER_TO_LOWER = {c: c + 32 for c in range(65, 91)}
SPACES = r"[^\x20\x09-\x0D]+"
WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def table(name):
    frame = pd.read_parquet(f"{data_dir('odd')}/{name}.parquet", dtype_backend="pyarrow")
    return list(frame.astype(object).where(frame.notna(), None).itertuples(index=False))


@pytest.fixture(scope="module")
def documents():
    return [(d.doc_id, d.text) for d in table("documents")]


def rows(job, spark, *columns):
    return Counter(map(tuple, job(spark, data_dir("odd")).select(*columns).collect()))


def windows(words, size):
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def test_archives_hold_every_page_and_one_response_for_each_payload(spark):
    pages = [(p.page_id, (p.html or "").encode()) for p in table("pages")]
    digests = [(i, len(b), base64.b32encode(hashlib.sha1(b).digest()).decode()) for i, b in pages]
    found = warc.archived_pages(spark, data_dir("odd")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest) for r in found) == Counter(digests)
    first = {}
    for i, _, digest in digests:
        if i is not None:
            first[digest] = min(i, first.get(digest, i))
    responses = [r for r in found if r.record_type == "response"]
    assert Counter(r.payload_digest for r in responses) == Counter({d for *_, d in digests})
    assert all(r.page_id == first.get(r.payload_digest) and r.refers_to is None for r in responses)
    assert all(r.refers_to == first.get(r.payload_digest) for r in found if r.record_type == "revisit")


def test_fingerprints_and_groups(spark, documents):
    prints = []
    for _, text in documents:
        words = re.findall(SPACES, (text or "").translate(UPPER_TO_LOWER))
        hashes = np.array([xxh64_intdigest(" ".join(w), 42) for w in windows(words, 3)], "uint64")
        bits = (hashes[:, None] >> np.arange(64, dtype="uint64")) & np.uint64(1)
        prints.append(sum(1 << b for b in range(64) if 2 * int(bits[:, b].sum()) > len(hashes)))
    values = np.array(sorted(set(prints)), "uint64")
    group = np.arange(len(values))
    for i, near in enumerate(np.bitwise_count(values[:, None] ^ values) <= 3):
        group[np.isin(group, group[near])] = group[i]
    group_of = dict(zip(map(int, values), group))
    lowest = defaultdict(list)
    for (i, _), p in zip(documents, prints):
        if i is not None:
            lowest[group_of[p]].append(i)
    want = Counter((i, f"{p:016x}", min(lowest[group_of[p]], default=None)) for (i, _), p in zip(documents, prints))
    assert rows(simhash.document_groups, spark, "doc_id", "fingerprint", "component_id") == want


def test_token_files(spark, documents):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for i, text in documents:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())] += 1
    found = sorted(token_files.stored_document_tokens(spark, data_dir("odd")).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


def test_benchmark_overlap(spark, documents):
    def cut(text):
        return re.findall(WORDS, (text or "").translate(UPPER_TO_LOWER))

    items = defaultdict(set)
    for item in table("benchmark"):
        for w in windows(cut(item.text), 13):
            items[w].add(item.item_id)
    sizes = {len(w) for w in items}
    want = Counter()
    for i, text in documents:
        words, hit, found = cut(text), set(), set()
        for size in sizes:
            for at in range(len(words) - size + 1):
                if (w := tuple(words[at:at + size])) in items:
                    hit.update(range(at, at + size))
                    found |= items[w]
        names = sorted(str(f) for f in found if f is not None)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        want[i, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words)] += 1
    assert rows(decontamination.benchmark_overlap, spark, "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                "contaminated") == want


def test_counts_behind_quality_rules(spark, documents):
    want = Counter()
    for i, text in documents:
        words = re.findall(SPACES, text or "")
        lines = [line for line in (text or "").split("\n") if re.search(SPACES, line)]
        eights = windows(words, 8) if len(words) >= 8 else []
        often = {w for w, n in Counter(eights).items() if n > 1}
        repeated = len({j for at, w in enumerate(eights) if w in often for j in range(at, at + 8)})
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
             len(lines) - len(set(lines)), repeated, len(words) < 20 or 100 * repeated > 30 * len(words)] += 1
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert rows(quality_rules.document_quality, spark, *columns) == want
    assert quality_rules.document_quality(spark, data_dir("odd")).where("base_failed and kept").isEmpty()


def test_token_digests(spark, documents):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, bpe.read_vocabulary().splitlines())}
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = Counter()
    for i, text in documents:
        ids = library.encode_ordinary(text or "")
        want[i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
             hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert rows(bpe.document_tokens, spark, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == want
