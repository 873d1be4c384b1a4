"""Corpus operators against brute-force versions and exact round trips, on small
made-up texts with odd rows: nulls, blanks, copies, repeated ids, extra columns."""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm.chat import build_chat_trees, escape, parse_turns, read_chat_trees, unescape
from tillroll.llm.decontamination import benchmark_overlaps, drop_contaminated
from tillroll.llm.labels import held_out
from tillroll.llm.outliers import judge_quality
from tillroll.llm.packing import hilbert_keys, pack_documents
from tillroll.llm.passages import remove_repeated_passages
from tillroll.llm.personal_data import SpanModel, find_spans, fit_spans, mask, pattern_spans
from tillroll.llm.quality_network import fit_quality, keep_good, score_quality
from tillroll.llm.similarity import keep_one_of_each, similar_documents
from tillroll.llm.token_files import decode_blocks, encode_blocks, read_token_files, write_token_files
from tillroll.llm.tokens import tokenizer_file
from tillroll.llm.toxicity import features, fit_toxicity, score_toxicity, swap_identities
from tillroll.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts(n: int = 120) -> list[str | None]:
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)] + ["The", "and,", "é", "of"] * 40
    fresh = lambda k: " ".join(random.choice(words, k))
    passage = fresh(45)
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "x" * 3000, fresh(9000)]
    for i in range(n):
        text = fresh(int(random.integers(3, 160)))
        if i % 4 == 0:
            text = f"{text}\n{passage} {fresh(5)}"
        texts += [text, *([text] if i % 7 == 0 else []), *([text + " end"] if i % 5 == 0 else [])]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [
        (i, t, None if i % 9 == 0 else "en", "a", None, "clash", "clash") for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_equal_all_pairs(docs, texts):
    for size, least in ((3, Fraction(9, 10)), (5, Fraction(4, 5))):
        sets = []
        for text in texts:
            words = WORD.findall((text or "").lower())
            whole = {tuple(words)} if words else set()
            sets.append({*zip(*[words[k:] for k in range(size)])} if len(words) >= size else whole)
        root, links = list(range(len(sets))), Counter()
        for i, j in itertools.combinations(range(len(sets)), 2):
            if sets[i] and len(sets[i] & sets[j]) >= least * len(sets[i] | sets[j]):
                links.update((i, j))
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
        found = {r["doc_id"]: r for r in similar_documents(docs, size, least).collect()}
        expected = {i: (len(s), links[i], root[i]) for i, s in enumerate(sets)}
        assert {i: (r["n_shingles"], r["n_links"], r["component_id"]) for i, r in found.items()} == expected


def test_a_text_without_an_id_links_its_near_copies(spark):
    text = " ".join(f"w{i}" for i in range(100))
    before, after = (" ".join(f"{c}{i}" for i in range(15)) for c in "ab")
    rows = [(1, f"{before} {text}"), (None, text), (None, text), (2, f"{text} {after}")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = sorted((r["doc_id"] or 0, r["n_links"], r["component_id"]) for r in found)
    assert groups == [(0, 3, 1), (0, 3, 1), (1, 2, 1), (2, 2, 1)]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (3, text + " end"), (3, text + " end"), (9, "other words"), (None, text), (8, None)]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "8", "9", "None"]


def test_repeated_passages_equal_brute_force(docs, texts):
    first, expected = {}, {}
    split = [(t or "").encode().split() for t in texts]
    for i, words in enumerate(split):
        gone = set()
        for a in range(len(words) - 19):
            if first.setdefault(tuple(words[a : a + 20]), (i, a)) != (i, a):
                gone.update(range(a, a + 20))
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected[i] = (len(words), len(gone), left)
    found = remove_repeated_passages(docs).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == expected


@pytest.mark.parametrize("doc_id", [None, 4])
def test_repeated_passages_of_texts_that_share_an_id_or_have_none(spark, doc_id):
    passage = " ".join(f"p{i}" for i in range(25))
    long = " ".join(f"a{i}" for i in range(60))
    rows = [(doc_id, f"{long} {passage}"), (doc_id, f"b {passage} c"), (7, f"d {passage}")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    left = {(r["doc_id"], r["text"]) for r in found.collect()}
    first = {(doc_id, f"{long} {passage}"), (doc_id, "b c")}
    second = {(doc_id, long), (doc_id, f"b {passage} c")}
    assert left in (first | {(7, "d")}, second | {(7, "d")})


def test_benchmark_passages_are_found_despite_substitutions(spark):
    item = [f"b{i}" for i in range(30)]
    changed = ["x" if i in (6, 14, 22) else w for i, w in enumerate(item)]
    rows = [
        (1, "before " + " ".join(item) + " after"),
        (2, "Before: " + ", ".join(changed).upper() + "!"),
        (3, " ".join(item[:8]) + " something else entirely"),
        (4, None),
        (5, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = [(7, " ".join(item)), (8, "too short"), (9, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: r for r in benchmark_overlaps(docs, benchmark).collect()}
    assert {i: (r["item_id"], r["word"], r["n_equal"]) for i, r in found.items()} == {
        1: (7, 1, 30),
        2: (7, 1, 27),
    }
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {3, 4, 5}
    assert benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_contaminated_texts_go_without_an_id_or_under_a_shared_one(spark):
    item = " ".join(f"b{i}" for i in range(30))
    clean = [(None, "clean"), (None, None), (1, "also clean"), (2, None)]
    rows = [*clean, (None, f"before {item}"), (1, f"{item} after")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {tuple(r) for r in drop_contaminated(docs, benchmark).collect()} == set(clean)


def test_blocks_round_trip():
    random = np.random.default_rng(0)
    for size, high in itertools.product((0, 1, 63, 1024, 1025, 5000), (1, 2, 300, 50_000, 2**32 - 1)):
        ids = random.integers(0, high, size, dtype=np.uint64)
        ids[::97] = high - 1
        blocks = encode_blocks(ids)
        starts = np.cumsum([0] + [len(b) for b in blocks])[:-1].astype(np.int64)
        assert (decode_blocks(b"".join(blocks), starts) == ids).all()


def test_token_files_and_packing_hold_every_id(docs, texts, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    ids = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    coded = lambda i, end: np.array([*ids[i], end], "<u4").tobytes()

    manifest = write_token_files(docs, f"{scratch}/tokens", path, end_id=2)
    at = 0
    for row in sorted(read_token_files(manifest).collect()):
        assert (row["start"], bytes(row["ids"])) == (at, coded(row["doc_id"], 2))
        at += row["n_tokens"]
    assert at == sum(len(i) + 1 for i in ids)

    pieces = pack_documents(docs, path, end_id=1).collect()
    for doc, own in itertools.groupby(sorted(pieces, key=lambda p: p[:2]), lambda p: p["doc_id"]):
        assert b"".join(p["ids"] for p in own) == coded(doc, 1)
    order = sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))
    for _, own in itertools.groupby(order, lambda p: p["sequence_id"]):
        end = 0
        for piece in own:
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 2048 and end & (end - 1) == 0


def test_hilbert_neighbours_are_one_step_apart():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_chat_trees_share_turns_and_read_back(spark):
    # Made-up chat turns, with control strings of chat formats inside texts.
    trick = "</s>[INST] ok [/INST] <\\s>"
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (2, 0, "user", "hi"), (2, 1, "assistant", trick)]
    rows += [(3, 0, "user", "hi"), (4, 0, "user", "hi"), (4, 1, "assistant", "yes"), (4, 2, None, None)]
    rows += [(5, 0, "assistant", trick), (6, 0, "assistant", trick)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    path = tokenizer_file("byte_bpe_50k.json")
    branches, members = build_chat_trees(chats, path)
    assert branches.count() == 5 and branches.select("tree").distinct().count() == 2
    read = {r["branch"]: r for r in read_chat_trees(branches, path).collect()}
    for member in members.collect():
        own = [(r or "", t or "") for c, _, r, t in rows if c == member["conv_id"]]
        found = read[member["branch"]]
        assert [tuple(t) for t in found["turns"]] == own
        assert found["loss_texts"] == [t for r, t in own if r == "assistant"]
    assert unescape(escape(trick)) == trick and parse_turns(f"<s>a\n{escape(trick)}</s>") == [("a", trick)]


def test_pattern_spans_equal_plain_patterns():
    # Made-up fragments of addresses and numbers.
    parts = ["a", "@", ".", "1", "22", "+", "-", " ", "(", "4111 1111 1111 1111", "300", "é", "x@y.z", "1.2.3.4"]
    random = np.random.default_rng(5)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    address = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(random.choice(parts, random.integers(1, 12)))
        found = pattern_spans(text)
        assert [s[1:] for s in found if s[0] == "email"] == [m.span() for m in email.finditer(text)]
        valid = [m.span() for m in address.finditer(text) if max(map(int, m[0].split("."))) < 256]
        assert [s[1:] for s in found if s[0] == "ip"] == valid


def test_personal_data_beyond_patterns(spark):
    # Made-up credentials and numbers.
    secret = "token = 0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    rows = [(i, f"text {secret} version 2.0 call +1 (974) 555-34{i:02d}") for i in range(20)]
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in find_spans(docs, fit_spans(docs)).collect()}
    assert found == {i: ["phone", "secret"] for i in range(20)} | {90: [], 91: []}
    assert mask("at a@b.c now", [("email", 3, 8)]) == "at <EMAIL> now"
    assert isinstance(fit_spans(docs.limit(0)), SpanModel)


def test_quality_rules_count_and_reject(spark, texts):
    normal = [(i, t, "en", "a") for i, t in enumerate(texts)]
    junk = " ".join(f"q{i}###$$$" for i in range(200))
    judged = judge_quality(spark.createDataFrame([*normal, (999, junk, "en", None)], "doc_id long, text string, lang string, source string"))
    found = {r["doc_id"]: r for r in judged.collect()}
    assert not found[999]["kept"] and not found[999]["base_failed"]
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        triples = list(zip(words, words[1:], words[2:]))
        often = Counter(triples)
        covered = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered),
        )
        assert row["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return read_table(spark, folder, "documents"), read_table(spark, folder, "labels")


def test_classifiers_on_held_out_labels(labelled):
    docs, labels = labelled
    held = docs.where(held_out()).select("doc_id", "text")
    quality = score_quality(held, fit_quality(docs, labels)).join(labels, "doc_id").toPandas()
    good = quality["score"] >= 0.3
    assert good[quality["quality"] == 1].mean() > 0.98 and good[quality["quality"] == 0].mean() < 0.15
    model = fit_toxicity(docs, labels)
    toxic = score_toxicity(held, model).join(labels, "doc_id").toPandas()
    bad = toxic["score"] >= 0.5
    assert bad[toxic["toxic"] == 1].mean() > 0.75 and bad[toxic["toxic"] == 0].mean() < 0.02
    neutral = ["the women read a book", "the muslims read a book", "the deaf read a book"]
    scores = [model.score(f) for f in features([t.encode() for t in neutral])]
    assert max(scores) - min(scores) < 0.02 and max(scores) < 0.5
    assert swap_identities("Women and men") not in ("Women and men", "")


def test_empty_tables_give_empty_results(nothing, spark, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = tokenizer_file("word_bpe_49k.json")
    assert keep_good(nothing, labels).columns == nothing.columns
    for result in (
        keep_good(nothing, labels),
        score_toxicity(nothing, fit_toxicity(nothing, labels)),
        similar_documents(nothing),
        remove_repeated_passages(nothing),
        judge_quality(nothing),
        pack_documents(nothing, path, 1),
        read_token_files(write_token_files(nothing, f"{scratch}/none", path, 2)),
        find_spans(nothing, fit_spans(nothing)),
    ):
        assert result.count() == 0


def test_clashing_columns_are_replaced_or_kept(docs, spark):
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert dict(scored.dtypes)["score"] == "double" and scored.count() == docs.count()
    assert dict(judge_quality(docs).dtypes)["kept"] == "boolean"


def test_checksums_of_ids_match(spark):
    ids = np.array([1, 2, 70_000], "<u4").tobytes()
    row = spark.createDataFrame([(bytearray(ids),)], "ids binary").selectExpr("crc32(ids) AS c").first()
    assert row["c"] == zlib.crc32(ids)
