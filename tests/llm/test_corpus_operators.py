"""Corpus operators against brute-force versions on small made-up texts."""

import hashlib
import math
import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

from roadwatch.llm import (
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    passages,
    quality_classifier,
    quality_rules,
    repeated_bytes,
    repeated_words,
    sharding,
)
from roadwatch.llm.suffix_array import suffix_array

# The columns after n_chars clash with names the operators use themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "key string, row_id string, shard string, n string, kept string, fingerprint string"
)
RNG = random.Random(5)


def prose(words, alphabet="abcdeo"):
    made = ["".join(RNG.choices(alphabet, k=RNG.randint(2, 7))) for _ in range(words)]
    return " ".join(made) + "."


def table(spark, texts):
    rows = [
        (doc_id, text, "xx", f"s{(doc_id or 0) % 3}", None, "k", "r", "s", "n", "k", "f")
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, SCHEMA)


BASE = prose(120)
PASSAGE = prose(60)
TEXTS = [
    (1, BASE),
    (2, BASE.replace(" ", "\n")),
    (3, None),
    (4, ""),
    (5, " \t\n"),
    (6, prose(40) + " " + PASSAGE + " " + prose(30)),
    (7, PASSAGE + " é " + prose(20)),
    (8, "ab " * 300),
    (9, prose(4000)),
    (9, None),
    (10, BASE + " end"),
    (11, "one"),
    (12, prose(30) + " " + PASSAGE[:150] + " " + prose(30) + " " + PASSAGE[:150]),
    (13, prose(70)),
    (13, None),
]
TEXTS[9] = TEXTS[8]
TEXTS[14] = TEXTS[13]


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, [*TEXTS, (None, BASE), (None, "without id")]).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pack(docs):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer_file).where("start = 0")


def classify(docs):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))
    model = quality_classifier.fit_quality_model(docs, labels)
    return docs.select(quality_classifier.quality_score(model, F.col("text")))


OPERATORS = {
    "exact": lambda d: exact_dedup.exact_duplicates(d, digest=True),
    "near": near_dedup.near_duplicates,
    "words": repeated_words.remove_known_words,
    "bytes": repeated_bytes.remove_repeated_bytes,
    "mix": mixing.mix_documents,
    "shards": lambda d: sharding.kd_tree_shards(d, shards=3),
    "pack": pack,
    "rules": lambda d: d.select(
        quality_rules.quality_verdict(quality_rules.train_line_model(d), F.col("text"))
    ),
    "language": lambda d: d.select(
        language_id.identify_language(language_id.train_context_trees(d), F.col("text"))
    ),
    "classifier": classify,
}


@pytest.mark.parametrize("name", list(OPERATORS))
def test_every_row_of_an_odd_table_is_answered(docs, empty, name):
    assert OPERATORS[name](docs).count() == len(TEXTS) + 2
    assert OPERATORS[name](empty).count() == 0


def test_exact_duplicates(docs):
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, digest=True).collect()}
    assert (got[1].keep_id, got[2].keep_id, got[1].group_size) == (1, 1, 3)
    assert {got[i].keep_id for i in (3, 4)} == {5} and got[5].kept and not got[3].kept
    assert got[13].group_size == 2 and got[13].kept
    assert got[2].text_sha256 == hashlib.sha256("".join(BASE.split()).encode()).hexdigest()


def test_known_words_match_brute_force(docs):
    got = {r.doc_id: r for r in repeated_words.remove_known_words(docs.where("doc_id > 0")).collect()}
    words = {doc_id: (text or "").split() for doc_id, text in TEXTS}
    first = {}
    for doc_id in sorted(words):
        for at in range(len(words[doc_id]) - 12):
            first.setdefault(tuple(words[doc_id][at : at + 13]), doc_id)
    for doc_id, text in words.items():
        gone = {
            at + step
            for at in range(len(text) - 12)
            for step in range(13)
            if first[tuple(text[at : at + 13])] < doc_id
        }
        assert got[doc_id].n_removed == len(gone)
        assert got[doc_id].kept == " ".join(w for at, w in enumerate(text) if at not in gone)


def test_repeated_bytes_match_brute_force(docs):
    got = repeated_bytes.remove_repeated_bytes(docs.where("doc_id > 0"), length=100).collect()
    texts = [(text or "").encode() for _, text in TEXTS]
    seen = {}
    for text in texts:
        for at in range(len(text) - 99):
            seen[text[at : at + 100]] = seen.get(text[at : at + 100], 0) + 1
    want = []
    for (doc_id, _), text in zip(TEXTS, texts):
        gone = bytearray(len(text))
        for at in range(len(text) - 99):
            if seen[text[at : at + 100]] > 1:
                gone[at : at + 100] = b"\1" * 100
        want.append((doc_id, sum(gone), bytes(b for b, cut in zip(text, gone) if not cut)))
    assert sorted((r.doc_id, r.n_removed, bytes(r.kept)) for r in got) == sorted(want)


@pytest.mark.parametrize("earlier_only", [True, False])
def test_no_task_compares_all_surroundings_of_a_common_phrase(spark, earlier_only):
    phrase = prose(8)
    texts = [f"{prose(12)} {phrase} {prose(12)}" for _ in range(2500)]
    texts += [f"{prose(5)} {text[20:-20]} {prose(5)}" for text in texts[:30]]
    made = table(spark, list(enumerate(texts)))

    def resolve(contents, windows, row_ids):
        assert len(contents) < 1500
        if earlier_only:
            return repeated_words.known_starts(contents, row_ids, 13)
        words = [content.split() for content in contents]
        windows = [[tuple(w[at : at + 13]) for at in range(len(w) - 12)] for w in words]
        every = [window for one in windows for window in one]
        return [[at for at, window in enumerate(one) if every.count(window) > 1] for one in windows]

    def fetch(data, places):
        words = data.split()
        for _, first, last in places.tolist():
            yield b" ".join(words[first : last + 13])

    found = passages.shared_windows(
        passages.identified(made), passages.word_units, 13, 6, earlier_only, fetch, resolve
    ).collect()
    where = {}
    for doc_id, text in enumerate(texts):
        words = text.split()
        for at in range(len(words) - 12):
            where.setdefault(tuple(words[at : at + 13]), []).append((doc_id, at))
    want = {place for places in where.values() for place in places[earlier_only:] if len(places) > 1}
    got = {
        (row.doc_id, (cut >> 12) + more) for row in found for cut in row.cuts for more in range((cut & 4095) + 1)
    }
    assert got == want and len(want) > 100


def test_suffix_array_and_automaton_match_sorting():
    for _ in range(500):
        text = bytes(RNG.choices(b"abc", k=RNG.randint(0, 20)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda at: text[at:])
        automaton, known = repeated_words.SuffixAutomaton(), bytes(RNG.choices(b"abc", k=12))
        automaton.add([bytes([b]) for b in known])
        longest = [
            max(size for size in range(end + 1) if text[end - size : end] in known)
            for end in range(1, len(text) + 1)
        ]
        assert automaton.matches([bytes([b]) for b in text]) == longest


def test_near_links_match_all_pairs(spark):
    values = [RNG.getrandbits(64) for _ in range(40)]
    for value in values[:20]:
        for distance in (3, 4, 5):
            values.append(value ^ sum(1 << bit for bit in RNG.sample(range(64), distance)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = near_dedup.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    parts = {r.node: r.component for r in near_dedup.connected_components(links).collect()}
    for at, one in enumerate(values):
        for other in range(at):
            if (one ^ values[other]).bit_count() <= 4:
                assert parts[signed[at]] == parts[signed[other]]
    assert len(set(parts.values())) == 20


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack_documents(docs.where("doc_id < 9"), path, window=64, open_windows=4).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in TEXTS[:8]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        mine = sorted((r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc_id)
        assert sum(length for _, length, _ in mine) == len(ids)
        for start, length, crc in mine:
            part = b"".join(i.to_bytes(4, "little") for i in ids[start : start + length])
            assert crc == zlib.crc32(part)
    for sequence in {r.sequence_id for r in rows}:
        places = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [offset for offset, _ in places] == [
            sum(length for _, length in places[:at]) for at in range(len(places))
        ]
        assert sum(length for _, length in places) <= 64


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encode = packing.token_ids(file.read())
    tokenizer = Tokenizer.from_file(path)
    for text in ["", "it's <|endoftext|> x<|endo", "a" + " " * 1_200_000 + "b", "१२ ½\x85\x1c  é\n\n"]:
        assert list(encode(text)) == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_are_told_apart_on_held_out_texts(spark):
    rows = [(i, prose(30, "abcde" if i % 2 else "abxyz"), "one" if i % 2 else "two") for i in range(120)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    trees = language_id.train_context_trees(made.where("doc_id < 80"))
    found = made.where("doc_id >= 80").select("lang", language_id.identify_language(trees, F.col("text")).alias("f"))
    assert found.where("lang = f.lang_pred").count() == 40


def test_a_language_with_few_documents_keeps_its_contexts(spark):
    rows = [(prose(30, "abcde"), "one") for _ in range(300)] + [(prose(30, "abxyz"), "two") for _ in range(6)]
    made = spark.createDataFrame(rows, "text string, lang string")
    trees = language_id.train_context_trees(made)
    new = spark.createDataFrame([(prose(30, "abxyz"),) for _ in range(20)], "text string")
    found = new.select(language_id.identify_language(trees, F.col("text")).alias("f"))
    assert found.where("f.lang_pred = 'two'").count() == 20


def plain_code_length(counts, data, end, depth=3):
    """A byte's probability after its context, from counts of every context's bytes:
    an escape leaves the bytes known here out of the shorter context."""
    if depth < 0:
        return {byte: 1 / 256 for byte in range(256)}
    lower = plain_code_length(counts, data, end, depth - 1)
    seen = counts.get(data[end - depth : end])
    if not seen:
        return lower
    total, left = sum(seen.values()) + len(seen), sum(p for byte, p in lower.items() if byte not in seen)
    return {
        byte: seen[byte] / total if byte in seen else len(seen) / total * p / left for byte, p in lower.items()
    }


def test_code_lengths_equal_those_of_plain_trees(spark, monkeypatch):
    monkeypatch.setattr(language_id, "_BLOCK", 50)
    learned = [prose(25, "abcdé") for _ in range(4)]
    made = spark.createDataFrame([(text, "one") for text in learned], "text string, lang string")
    trees = language_id.train_context_trees(made)
    counts = {}
    for text in learned:
        data = b"\n\n\n" + text.encode()
        for end in range(3, len(data)):
            for depth in range(4):
                seen = counts.setdefault(data[end - depth : end], {})
                seen[data[end]] = seen.get(data[end], 0) + 1
    texts = [prose(12, "abcdéxy"), "", "A", prose(40, "abc")]
    for text, found in zip(texts, language_id.text_lengths(trees, texts)):
        data = b"\n\n\n" + text.lower().encode()
        want = sum(-math.log2(plain_code_length(counts, data, end)[data[end]]) for end in range(3, len(data)))
        assert found[0] == pytest.approx(want, rel=1e-5)


def test_rules_reject_symbols_and_keep_prose(spark):
    texts = [(i, "\n".join(prose(15) for _ in range(8))) for i in range(40)]
    texts += [(i, "\n".join(prose(15).replace(" ", "$$$ ") for _ in range(8))) for i in range(40, 60)]
    made = table(spark, texts)
    verdict = quality_rules.quality_verdict(quality_rules.train_line_model(made), F.col("text"))
    kept = [r.doc_id for r in made.where(verdict["kept"]).select("doc_id").collect()]
    assert sorted(kept) == list(range(40))


def test_rules_reject_menus_and_keep_prose_on_one_long_line(spark):
    texts = ["\n".join(prose(15) for _ in range(8)) for _ in range(40)]
    vocabulary = prose(400).split()
    texts += [" ".join(RNG.choices(vocabulary, k=5000)) + "." for _ in range(5)]
    # Made-up menus: the same entries in another order on every page.
    entries = [prose(3)[:-1] for _ in range(40)]
    texts += ["\n".join(RNG.sample(entries, 30)) for _ in range(40)]
    made = table(spark, list(enumerate(texts)))
    verdict = quality_rules.quality_verdict(quality_rules.train_line_model(made), F.col("text"))
    kept = [r.doc_id for r in made.where(verdict["kept"]).select("doc_id").collect()]
    assert sorted(kept) == list(range(45))


def test_shards_are_even_and_slots_gapless(spark):
    made = table(spark, [(i, prose(RNG.randint(1, 60))) for i in range(400)])
    rows = sharding.kd_tree_shards(made, shards=5).collect()
    sizes = [sum(r.size for r in rows if r.shard == shard) for shard in range(5)]
    assert max(sizes) - min(sizes) < 1000
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("sent", [1000, 1])
def test_shards_tell_similar_sources_apart(spark, monkeypatch, sent):
    monkeypatch.setattr(sharding, "SENT_GROUPS", sent)
    names = ["src3", "src7", "src12", "https://a.example", "https://b.example", None, "src31", "x"]
    rows = [(at, "same text", "en", names[at % 8]) for at in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = sharding.kd_tree_shards(made, shards=8).join(made, "doc_id").groupBy("shard")
    found = found.agg(F.collect_set(F.coalesce("source", F.lit("none"))).alias("names")).collect()
    assert len(found) == 8 and all(len(row.names) == 1 for row in found)


def test_mixing_meets_named_targets(spark):
    made = table(spark, [(i, prose(20)) for i in range(900)])
    targets = {"source": {"s0": 0.6, "s1": 0.3, "s2": 0.1}, "lang": 1.0, "topic": 1.0}
    mixed = mixing.mix_documents(made, topic=F.lit("t"), targets=targets, keep_tokens=0.4)
    shares = mixed.groupBy("source").agg(F.sum(F.col("tokens") * F.col("probability")).alias("t"))
    found = {r.source: r.t for r in shares.collect()}
    total = sum(found.values())
    assert all(abs(found[s] / total - share) < 0.01 for s, share in targets["source"].items())
