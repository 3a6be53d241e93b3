"""Corpus operators against brute-force versions, on small invented tables with odd rows."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from eventide.llm import (byte_repeats, decontamination, fuzzy_lines, hidden_markov, language, mixing, passages, repeats, simhash,
                          spot_signatures, token_records)
from eventide.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, part int, hashes string, _key int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(seed: int, n: int, vocabulary: str = "abcdefghij") -> str:
    """Made-up words, for the tests only."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(vocabulary, k=rng.randint(2, 6))) for _ in range(n))


def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, shared passages, nulls, empty and long texts, repeated ids."""
    base, shared = invented(1, 200), invented(2, 70)
    texts = [base, base, base + " end", invented(3, 40) + " " + shared + " " + invented(4, 30), shared, None, "", " \n\t ", None,
             invented(5, 5000), "É " * 60, "É " * 80, shared.upper(), invented(6, 49), invented(6, 49), "x", "1 2 3 !?"]
    made = [(100 - i, t, "aa" if i % 2 else None, ("s1", "s2", None)[i % 3]) for i, t in enumerate(texts)]
    made += [(100, base, "aa", "s1"), (None, base, "aa", "s1"), (None, shared, None, None), (50, shared, "bb", "s2"), (50, invented(7, 90), "bb", "s2")]
    return [(*r, 1, "x", 2) for r in made]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def same(got, want) -> None:
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def expected_left(units, joined, window=50):
    """Units and what stays without windows that a smaller id has; rows without an id come last."""
    data = [(math.inf if r[0] is None else r[0], r[0], units(r[1] or "")) for r in rows()]
    first = {}
    for order, _, u in sorted(data, key=lambda d: d[0]):
        for i in range(len(u) - window + 1):
            first.setdefault(u[i:i + window], order)
    for order, doc_id, u in data:
        gone = set()
        for i in range(len(u) - window + 1):
            if first[u[i:i + window]] < order:
                gone.update(range(i, i + window))
        yield doc_id, len(u), len(gone), joined([x for i, x in enumerate(u) if i not in gone])


@pytest.fixture()
def many_parts(monkeypatch):
    """Deal even small tables over many parts and shards."""
    monkeypatch.setattr(repeats, "PART", 4000)
    monkeypatch.setattr(repeats, "SHARD", 8000)


def test_parts_follow_the_text(docs, many_parts):
    size = sum(len((r[1] or "").encode()) for r in rows())
    parts, shards = repeats.with_parts(docs)
    assert shards == size // 8000 + 1 > 3
    assert 3 < parts.select("part").distinct().count() <= size // 4000 + 1


def test_repeated_passages(docs, empty, many_parts):
    got = passages.remove_repeated_passages(docs).collect()
    want = list(expected_left(lambda t: tuple(WORD.findall(t)), " ".join))
    assert sum(w[2] for w in want) > 200
    same(got, want)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_repeated_bytes(docs, empty, many_parts):
    got = byte_repeats.remove_repeated_bytes(docs).select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()
    same(got, expected_left(str.encode, lambda b: hashlib.sha256(bytes(b)).hexdigest()))
    assert byte_repeats.remove_repeated_bytes(empty).count() == 0


def test_a_bin_of_stretches_is_settled_on_its_own():
    """Windows of four bytes: "bcde" begins in document 2 first, the windows after it in document 5."""
    told = byte_repeats.earliest_owners({b"abcdef": 5, b"bcde": 2, b"cdefg": 9}, 4)
    assert {s: found[1:] for s, found in told.items()} == {b"abcdef": ([0, 1, 2], [5, 2, 5]), b"bcde": ([0], [2]), b"cdefg": ([0, 1], [5, 9])}


def test_common_prefix_groups_match_sorted_strings():
    text = np.frombuffer(("banana band" * 3 + "\x00").encode(), np.uint8)
    order, group = byte_repeats.common_prefix_groups(text, 4)
    by_prefix = {}
    for start, g in zip(order.tolist(), group.tolist()):
        if start + 4 <= len(text):
            by_prefix.setdefault(text[start:start + 4].tobytes(), set()).add(g)
    assert all(len(g) == 1 for g in by_prefix.values()) and len(set.union(*by_prefix.values())) == len(by_prefix)


def test_near_duplicates(docs, empty):
    def fingerprint(text):
        words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    data = [(r[0], fingerprint(r[1])) for r in rows()]
    group = list(range(len(data)))
    for _ in data:
        group = [min(group[j] for j, b in enumerate(data) if (a[1] ^ b[1]).bit_count() <= 4) for a in data]
    name = {g: min((d[0] for d, h in zip(data, group) if h == g and d[0] is not None), default=None) for g in group}
    got = simhash.near_duplicates(docs).select("doc_id", F.hex("fingerprint"), "component_id").collect()
    same(got, [(d[0], f"{d[1]:X}", name[g]) for d, g in zip(data, group)])
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_trie_join_finds_every_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 10, 300).astype(np.uint64) << np.uint64(27)
    prints = np.unique(prints)
    parent = simhash.trie_components(prints, np.zeros(len(prints), np.int64), 1)
    for i, p in enumerate(prints):
        assert all(parent[i] == parent[j] for j in np.flatnonzero(np.bitwise_count(prints ^ p) <= 1))


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, j) for j in range(101, 160)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    same(got, [(i, 1) for i in range(1, 41)] + [(i, 100) for i in range(100, 160)])


@pytest.fixture(scope="module")
def benchmark(spark):
    shared = invented(2, 70).split()
    return spark.createDataFrame([(1, " ".join(shared[10:40])), (2, "É é"), (3, None), (4, ""), (5, invented(9, 30)), (5, invented(9, 30))],
                                 "item_id long, text string")


def test_benchmark_passages(docs, empty, benchmark):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: word.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))
    windows = {}
    for item, text in benchmark.collect():
        w = split(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    want = []
    for r in rows():
        w, hit, items = split(r[1]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if found := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        want.append((r[0], len(w), len(hit), ",".join(sorted(items)), bool(hit) and 20 * len(hit) >= len(w)))
    got = decontamination.contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.array_join("items", ","), "contaminated").collect()
    same(got, want)
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == sum(not w[4] for w in want)
    spans = decontamination.decontaminate(docs, benchmark, remove="spans")
    same([(r[0], len(split(r[1]))) for r in spans.collect()], [(w[0], w[1] - w[2]) for w in want])
    assert decontamination.contamination(empty, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_mix_meets_its_targets(docs, empty, spark):
    many = spark.createDataFrame([(i, invented(i, i % 30), f"s{i % 7 * (i % 2)}") for i in range(600)], "doc_id long, text string, source string")
    got = mixing.mix_sources(many).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_sources(many.repartition(5)).collect()))
    source = {r["doc_id"]: r["source"] for r in many.collect()}
    targets = {source[r["doc_id"]]: r["target"] for r in got}
    for name, target in targets.items():
        mine = [r for r in got if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in mine) - target) <= 30
        assert all(r["taken"] <= 3 * r["size"] for r in mine) and target <= 3 * mine[0]["source_size"] + 1e-6
    assert math.isclose(sum(targets.values()), sum(r["size"] for r in got))
    repeated = mixing.repeat_documents(many).filter("text <> ''").select(F.size(F.split("text", " "))).collect()
    assert abs(sum(r[0] for r in repeated) - sum(r["taken"] for r in got)) <= 30 * len(targets)
    assert mixing.repeat_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs).count() == len(rows()) and mixing.mix_sources(empty).count() == 0


def test_token_records_round_trip(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    index, folder = token_records.tokenize_corpus(docs, path)
    read = token_records.read_records(index, folder).orderBy("start").collect()
    same([(r["doc_id"], r["ids"]) for r in read], [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0]) for r in rows()])
    assert [r["start"] for r in read] == np.cumsum([0, *(r["n_tokens"] for r in read)])[:-1].tolist()
    ids = [r["doc_id"] for r in read if r["doc_id"] is not None]
    assert ids == sorted(ids)
    assert token_records.tokenize_corpus(empty, path)[0].count() == 0


def test_encoder_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_records.Encoder(path)
    for text in ("", " ", "It's  a\n\n test   ", "<|endoftext|> x", "naïve 😀　日本語 12a", "\ta\x00b'll 'S"):
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_are_told_apart(spark, docs, empty):
    sample = spark.createDataFrame([(i, invented(i, 30, "abcdef" if i % 2 else "uvwxyz"), "aa" if i % 2 else "zz") for i in range(60)],
                                   "doc_id long, text string, lang string")
    found = language.identify(sample.filter("doc_id >= 40"), language.train(sample.filter("doc_id < 40"))).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.9 < r["score"] <= 1 for r in found)
    odd = language.identify(docs, language.train(sample)).collect()
    assert len(odd) == len(rows())
    assert all((r["lang_pred"] == "und") == (not any(c.isalpha() for c in r["text"] or "")) for r in odd)
    assert {r["lang_pred"] for r in language.identify(docs, language.train(empty)).collect()} == {"und"}
    assert language.identify(empty, language.train(sample)).count() == 0


def test_documents_with_letters_stay_without_known_languages(spark, docs):
    unnamed = docs.withColumn("lang", F.lit(None).cast("string"))
    want = [r[0] for r in rows() if any(c.isalpha() for c in r[1] or "")]
    for table in (docs, unnamed):
        same([(r["doc_id"],) for r in corpus_pipeline.known_language(spark, table, "").collect()], [(i,) for i in want])


def test_likelihood(docs, empty):
    got = hidden_markov.score_corpus(docs, docs.filter("doc_id < 97")).collect()
    split = lambda t: [*WORD.findall((t or "").translate({i: i + 32 for i in range(65, 91)})), ""]
    count = {}
    for r in rows():
        for w in split(r[1]) if r[0] is not None and r[0] < 97 else ():
            count[w] = count.get(w, 0) + 1
    total = sum(count.values())
    want = sorted(((str(r[0]), len(split(r[1])), sum(w in count for w in split(r[1])), total,
                    sum(math.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in split(r[1]))) for r in rows()))
    for a, b in zip(sorted((str(r[0]), *r[1:5]) for r in got), want):
        assert a[:4] == b[:4] and math.isclose(a[4], b[4], rel_tol=1e-9)
    assert all(r["score"] < 0 for r in got)
    assert hidden_markov.score_corpus(docs, empty).count() == len(rows())


def test_every_training_round_learns_from_all_texts(spark):
    """Made-up texts, more than 2,000, against the same rounds over all of them at once."""
    texts = [invented(i, 3 + i % 5, "abc") for i in range(4500)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    words = hidden_markov.vocabulary(hidden_markov.word_counts(table))
    got = hidden_markov.train(table, words)
    symbols = [words.encode(hidden_markov.tokens(t))[1] for t in texts]
    rng, k = np.random.default_rng(5), hidden_markov.STATES
    want = hidden_markov.Model.from_counts(rng.random(k), np.eye(k) * 20 + 1, rng.random((words.symbols + hidden_markov.GROUPS, k)))
    for _ in range(17):
        want = hidden_markov.Model.from_counts(*hidden_markov.expected_counts(want, np.concatenate(symbols), np.array([len(s) for s in symbols])))
    assert np.allclose(got.step, want.step, atol=1e-6) and np.allclose(got.emit, want.emit, atol=1e-6)


def test_symbols_of_known_words_are_looked_up_once(monkeypatch):
    asked = []
    group = hidden_markov._group
    monkeypatch.setattr(hidden_markov, "_group", lambda word: asked.append(word) or group(word))
    words = hidden_markov.Vocabulary({b"often": 0, b"seldom": 1}, np.array([9, 2]), 1, np.zeros(hidden_markov.GROUPS, np.int64), 11, 2)
    place, symbol = words.encode([b"often", b"seldom", b"never"] * 5)
    assert place.tolist() == [0, 1, -1] * 5 and symbol.tolist() == [0, 1 + group(b"seldom"), 1 + group(b"never")] * 5
    assert asked.count(b"seldom") == 1


def test_forward_pass_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = hidden_markov.Model.from_counts(rng.random(2), rng.random((2, 2)), rng.random((3, 2)))
    total = 0.0
    for a in range(3):
        for b in range(3):
            total += 10 ** hidden_markov.forward_log10(model, [np.array([a, b])])[0]
    assert math.isclose(total, 1)


def test_fingerprints(docs, empty, spark):
    got = spot_signatures.compare_with_next(docs).collect()
    assert len(got) == len(rows()) and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert spot_signatures.compare_with_next(empty).count() == 0
    prose = "the quick fox of red hills and a lazy dog in deep woods"
    near = spark.createDataFrame([(1, prose), (2, prose + " !"), (3, "the other of many words and a new one in old towns"), (4, None)], "doc_id long, text string")
    group = {r["doc_id"]: r["group"] for r in spot_signatures.near_duplicates(near).collect()}
    assert group[1] == group[2] and len(set(group.values())) == 3
    edited = {r["doc_id"]: r["edited_sha256"] for r in spot_signatures.compare_with_next(near).collect()}
    cut = len(prose) // 3
    assert edited[1] == hashlib.sha256(prose[:len(prose) - cut].encode()).hexdigest()


def test_fingerprints_compare_with_the_next_document(docs):
    """Order, edited texts and likenesses against plain Python, with the corpus's own common words."""
    common = set(spot_signatures.common_words(docs))
    distinct = {w for r in rows() for w in re.findall(r"[^\W_]+", (r[1] or "").lower())}
    assert len(common) == min(spot_signatures.COMMON, len(distinct) // 8)

    texts = {(r[0], r[1] or "") for r in rows()}
    got = spot_signatures.compare_with_next(docs).collect()
    edits = {(r["doc_id"], r["edited_sha256"]) for r in got}
    by_id = {}
    for doc_id, text in texts:
        by_id.setdefault(doc_id, []).append(text)
    ids = sorted((i for i in by_id if i is not None), reverse=True)
    for doc_id, after in zip(ids, ids[1:]):
        if len(by_id[doc_id]) == len(by_id[after]) == 1:
            text, start = by_id[doc_id][0], by_id[after][0]
            cut = len(text) // 3
            edited = text[:len(text) - cut] + start[:cut]
            assert (doc_id, hashlib.sha256(edited.encode()).hexdigest()) in edits
    long = next(r for r in got if r["n_chars"] > 10000)
    assert 0.3 < long["near_edited"] < 0.9 and long["near_next"] < 0.1


def test_signatures_equal_plain_chains(spark):
    """Where common words stand close together, signatures are exactly the pairs of content words after them."""
    common = ["the", "of"]
    text = "the red fox of old hills the fox saw of the red fox the"
    words = text.split()
    chains = {tuple([w for w in words[i + 1:i + 9] if w not in common][:2]) for i, w in enumerate(words) if w in common} - {()}
    table = spark.createDataFrame([(text, [(*c, None)[:2] for c in chains])], "text string, chains array<struct<a: string, b: string>>")
    got = table.select(spot_signatures.signatures(F.col("text"), common).alias("found"),
                       F.array_sort(F.transform("chains", lambda c: F.hash(c["a"], c["b"]))).alias("want")).first()
    assert got["found"] == got["want"]


def test_languages_without_common_words_keep_a_likeness(spark):
    """Made-up Cyrillic and Greek texts among many others: one changed word leaves most signatures."""
    texts = [invented(n, 80) for n in range(60)]
    for letters in ("абвгдежзик", "αβγδεζηθικ"):
        text = invented(7, 90, letters)
        words = text.split()
        texts += [text, " ".join([*words[:40], "слово", *words[41:]])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    common = spot_signatures.common_words(table)
    found = [set(r[0]) for r in table.orderBy("doc_id").select(spot_signatures.signatures(F.col("text"), common)).collect()]
    for a, b in ((60, 61), (62, 63)):
        assert not set(texts[a].split()) & set(common)
        assert len(found[a] & found[b]) / len(found[a] | found[b]) > 0.7


def test_similar_lines(spark, empty):
    line = invented(1, 40)
    table = spark.createDataFrame([(1, f"{line}\n\n{invented(2, 30)}", 0), (2, f"{line} more\n{invented(3, 30)}", 0), (3, None, 0), (3, "", 0), (4, line, 0), (4, line, 0)],
                                  "doc_id long, text string, n_lines int")
    got = fuzzy_lines.remove_repeated_lines(table).select("doc_id", "text", "n_lines", "n_removed").collect()
    same(got, [(1, f"{line}\n\n{invented(2, 30)}", 3, 0), (2, invented(3, 30), 2, 1), (3, None, 0, 0), (3, "", 1, 0), (4, "", 1, 1), (4, "", 1, 1)])
    assert fuzzy_lines.remove_repeated_lines(empty).count() == 0


def test_similar_lines_meet_in_crowded_buckets(spark):
    """Lines of 30 families, all made up, that share a bucket because they start alike."""
    rng = random.Random(5)
    opening = invented(20, 60).split()
    families = [opening + invented(100 + f, 40).split() for f in range(30)]
    lines = [" ".join(w if i != rng.randrange(40, 100) else "changed" for i, w in enumerate(family)) + f" {n}"
             for family in families for n in range(6)]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "doc_id long, text string")

    def found(text):
        return {text[i:i + 9] for i in range(len(text) - 8)}

    sets, group = [found(text) for text in lines], list(range(len(lines)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    gone = {r["doc_id"] for r in fuzzy_lines.repeated_lines(table).collect()}
    assert 1 < len(set(group)) < len(lines) and gone == {i for i, g in enumerate(group) if g != i}


def test_lines_that_only_start_alike_stay(spark):
    """Made-up lines whose words differ after their first 9 characters."""
    lines = ["Order 1000000001", "Order 1000000002", "https://example.org/a/first", "https://example.org/b/other", "今天天气很好我们去公园散步",
             "今天天气很好我们去图书馆看书", "short", "shore"]
    table = spark.createDataFrame([(i, text) for i, text in enumerate([*lines, "SHORT"])], "doc_id long, text string")
    assert [r["doc_id"] for r in fuzzy_lines.repeated_lines(table).collect()] == [len(lines)]


def test_near_copies_on_one_template_are_all_found(spark):
    """Made-up pairs of near copies; all lines share most of their text, so buckets are crowded."""
    template = invented(30, 40)
    pairs = [f"{template} {invented(1000 + i, 16)}" for i in range(400)]
    lines = [*pairs, *(f"{text} end" for text in pairs)]
    table = spark.createDataFrame([(i, text) for i, text in enumerate(lines)], "doc_id long, text string")
    assert {r["doc_id"] for r in fuzzy_lines.repeated_lines(table).collect()} == set(range(400, 800))


def test_checksums_are_masked():
    assert token_records.masked(b"abc") != zlib.crc32(b"abc")


def test_sorting_finds_the_first_borders():
    """Made-up bytes; backward steps are only needed beyond what the sort has compared."""
    text = np.frombuffer(b"abcabcabdabcabcabd" * 9 + b"\xff", np.uint8)
    order, border, known = byte_repeats.suffix_order(text, 51)
    data = text.tobytes()
    assert known == 32
    inside = [i for i in range(1, len(order)) if max(order[i - 1], order[i]) + known <= len(data)]
    assert all(border[i] == (data[order[i - 1]:][:known] != data[order[i]:][:known]) for i in inside)


def test_pieces_are_those_of_the_tokenizer():
    """Made-up texts of letters, numbers, marks and white space of many scripts, within and beyond the 65,536 common characters."""
    rng = random.Random(4)
    common = [*" \n\t's1a\u3000\x1c\x85\xa0", *(chr(rng.randrange(1, 0xD800)) for _ in range(200))]
    for alphabet in (common, [*common, "\U0001d400", "\U0001f600", "\U00020000"]):
        for _ in range(300):
            text = "".join(rng.choices(alphabet, k=40))
            assert token_records.pieces_of(text) == token_records.PIECE.findall(text)


def test_expected_counts_are_those_of_all_paths():
    """A made-up model and sequences short enough to sum over every path of states."""
    rng = np.random.default_rng(8)
    model = hidden_markov.Model.from_counts(rng.random(2), rng.random((2, 2)), rng.random((3, 2)))
    sequences = [[0, 2, 1, 1], [2], [1, 0]]
    start, step, emit = np.zeros(2), np.zeros((2, 2)), np.zeros((3, 2))
    for seen in sequences:
        paths = list(itertools.product(range(2), repeat=len(seen)))
        weight = [model.start[p[0]] * np.prod([model.step[a, b] for a, b in zip(p, p[1:])]) * np.prod([model.emit[s, k] for s, k in zip(seen, p)])
                  for p in paths]
        for p, w in zip(paths, np.array(weight) / sum(weight)):
            start[p[0]] += w
            for a, b in zip(p, p[1:]):
                step[a, b] += w
            for s, k in zip(seen, p):
                emit[s, k] += w
    got = hidden_markov.expected_counts(model, np.concatenate(sequences), np.array([len(s) for s in sequences]))
    assert all(np.allclose(a, b) for a, b in zip(got, (start, step, emit)))
