"""Text operators against brute-force versions, on small made-up rows with odd ones among them."""

import os
import random
import re

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from basketlens.llm import fingerprint_dedup, line_cleaning, neighbour_vote, piece_encoding, source_mixing, token_tables
from basketlens.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The quick brown fox met {} old friends near the river and they talked about {} for a long time."
SCHEMA = "doc_id bigint, text string, source string, lang string, n_chars bigint, size int, label int"


def rows():
    draw = random.Random(3)
    texts = [None, "", " \n\t ", "word", "\x0b a\x1cb \n\n c\n c\n c", "q w e r t y u i o " * 9,
             "a b c d e f g h i j a b c d e f g h z z", "# $ <x> |" * 30, "é 中 😀 <|endoftext|> <s>  x \n y ",
             "home | about | news | contact | shop\n" * 8 + PROSE.format(1, 2), "long " * 30_000]
    texts += [PROSE.format(draw.random(), draw.random()) + "\n" + " ".join(draw.choices("abcdefgh", k=n)) for n in range(1, 40)]
    texts += [" ".join(f"w{draw.random()}" for _ in range(80))] * 3
    out = [(i, t, [None, "a", "b", "é"][i % 4], "en", 7, 1, None) for i, t in enumerate(texts)]
    return out + [out[12], (None, "no id here", None, None, None, None, None), (12, "the same id, other text", "b", None, 1, 1, 1)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3).cache()


def as_key(values):
    return tuple(str(v) for v in values)


def test_line_cleaning_measures(documents):
    def measure(text):
        words, lines, at = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)], {}
        for i in range(len(words) - 7):
            at.setdefault(tuple(words[i:i + 8]), []).append(i)
        repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(8)}
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                len(lines) - len(set(lines)), len(repeated))

    found = line_cleaning.measure_documents(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(as_key, found)) == sorted(as_key((r[0], *measure(r[1]))) for r in rows())


def test_short_lines_that_are_no_boilerplate_stay(spark):
    stay = ["# Intro", "* milk", "Stop!", "Read more about the river and the old friends who met there.", "5 % of $9"]
    go = ["###", "Buy!!! Now!!!", "Read more", "(c) Example. All rights reserved.", "*** $$$ ***"]
    lines = spark.createDataFrame([("\n".join([*stay, *go]),)], "text string")
    assert lines.select(line_cleaning.clean_text(F.col("text"))).first()[0].split("\n") == stay


def test_line_cleaning_removes_lines_then_documents(spark):
    menu = "home | about | news | shop"
    texts = [(1, PROSE.format(1, 2) + "\n" + menu), (2, (menu + "\n") * 9 + PROSE.format(3, 4)), (3, PROSE.format(5, 6))]
    kept = line_cleaning.keep_clean_documents(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in kept} == {1: PROSE.format(1, 2), 3: PROSE.format(5, 6)}


def test_line_cleaning_keeps_long_texts_on_one_line(spark):
    draw = random.Random(8)
    # Common words come often and rare ones seldom, as in real texts: under a third of the words are distinct.
    prose = " ".join(f"w{int(1.0004 ** draw.randrange(20_000))}" for _ in range(20_000))
    assert 3 * len(set(prose.split())) < 20_000
    menu = "home about news shop contact " * 400
    table = spark.createDataFrame([(1, prose), (2, prose + "\n" + menu)], "doc_id int, text string")
    assert {r.doc_id: r.text for r in line_cleaning.keep_clean_documents(table).collect()} == {1: prose, 2: prose}


def test_fingerprints_and_groups(documents):
    def fingerprint(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    nodes = [(r[0], fingerprint(r[1])) for r in rows()]
    group = list(range(len(nodes)))
    for i, (_, a) in enumerate(nodes):
        for j, (_, b) in enumerate(nodes[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((nodes[i][0] for i in range(len(nodes)) if group[i] == g and nodes[i][0] is not None), default=None) for g in group}
    want = [(i, f"{f:016x}", least[g]) for (i, f), g in zip(nodes, group, strict=True)]
    assert sorted(map(as_key, fingerprint_dedup.near_duplicate_groups(documents).collect())) == sorted(map(as_key, want))
    assert fingerprint_dedup.keep_one_of_each_group(documents).count() == len(set(group))


def test_crowded_keys_find_the_same_groups(spark, monkeypatch):
    draw = random.Random(5)
    base = draw.getrandbits(63)
    values = {base} | {base ^ (1 << draw.randrange(60)) ^ (1 << draw.randrange(60)) for _ in range(60)} | {draw.getrandbits(63) for _ in range(50)}
    left, groups = set(values), set()
    while left:
        group = grown = {left.pop()}
        while grown:
            grown = {v for v in left if any((v ^ g).bit_count() <= 4 for g in grown)}
            left -= grown
            group = group | grown
        groups.add(frozenset(group)) if len(group) > 1 else None
    monkeypatch.setattr(fingerprint_dedup, "CROWD", 16)
    table = spark.createDataFrame([(v,) for v in values], "value bigint")
    found = connected_components(fingerprint_dedup.fingerprint_links(table)).groupBy("component").agg(F.collect_set("node").alias("n"))
    assert {frozenset(r.n) for r in found.collect()} == groups


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(1000, 1001 + i) for i in range(50)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(len({r.node for r in found if r.component == c}) for c in {r.component for r in found}) == [51, 101]


def test_piece_encoding_equals_the_library(documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = piece_encoding.encode_documents(documents, model).select("doc_id", "token_ids", "decoded_text").collect()
    ids = [(r[0], library.encode(r[1] or "")) for r in rows()]
    assert sorted(map(as_key, found)) == sorted(as_key((i, e, library.decode(e))) for i, e in ids)


def test_codecs_equal_their_libraries_on_known_and_new_texts():
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_encoding.PieceCodec(file.read())
    with open(os.path.join(folder, "byte_bpe_50k.json")) as file:
        words = token_tables.WordCodec(file.read(), None)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    draw = random.Random(9)
    parts = ["a", "The", "don't", "'s", "x.y", "...", "\n", "\t", " ", "  ", "\r\n", "\x1c", "\x85", "\xa0", "é", "中", "😀", "ß,", "ɐ", "Ա",
             "$", "12", "²", "_", "▁", "</s>", "<0x0A>", ").", "http://", "\0"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)]
    for _ in range(2):  # the second time nothing is new
        ids = pieces.encode(texts)
        assert [i.tolist() for i in ids] == pieces.library.encode(texts)
        assert [pieces.decode(i.tolist()) for i in ids] == [pieces.library.decode(i.tolist()) for i in ids]
        assert [i.tolist() for i in words.encode(texts)] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("remembered", [0, 1 << 20])
def test_each_new_word_is_encoded_once(monkeypatch, remembered):
    """Words made up for the test, with the marks that follow words."""
    from tokenizers import Tokenizer
    monkeypatch.setattr(token_tables, "REMEMBERED_BYTES", remembered)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file) as about:
        codec = token_tables.WordCodec(about.read(), 0)
    seen, encode = [], codec.words.encode
    codec.words.encode = lambda words: seen.extend(words.to_pylist()) or encode(words)
    texts = ["so öster, tis'", "x öster, ver.\nThe*** ver.\nThe*** don't' a.,b", None, "", " x <|endoftext|> y", "a \n  b", "中文. ǅa!? x"] * 3
    want = [[*e.ids, 0] for e in Tokenizer.from_file(file).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    for _ in range(2):
        assert [i.tolist() for i in codec.encode(texts)] == want
    assert len(seen) == len(set(seen)) * (1 if remembered else 2)  # once for each call if none are remembered


def test_pieces_reach_from_numerals_to_punctuation():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = piece_encoding.PieceCodec(file.read())
    texts = ["It has 30 m².", "km².", "m², x³) and ½."]
    assert [i.tolist() for i in codec.encode(texts)] == codec.library.encode(texts)


def test_a_wrong_cut_inside_a_word_is_noticed():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        codec = piece_encoding.PieceCodec(file.read())
    codec.chunks = re.compile(".").findall
    with pytest.raises(AssertionError):
        codec.encode(["word"])


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_token_tables_round_trip(spark, documents, scratch, encoding):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    token_tables.write_tokens(documents, f"{scratch}/tokens", encoding=encoding)
    read = token_tables.read_tokens(spark, f"{scratch}/tokens")
    want = [(r[0], [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]) for r in rows()]
    assert sorted(map(as_key, read.select("doc_id", "token_ids").collect())) == sorted(map(as_key, want))
    placed = token_tables.with_starts(read.drop("token_ids")).orderBy("start").collect()
    assert [r.start for r in placed] == [sum(p.n_tokens for p in placed[:i]) for i in range(len(placed))]
    assert [r.doc_id for r in placed] == sorted((r.doc_id for r in placed), key=lambda i: (i is not None, i))


def test_mixture_meets_its_targets(documents):
    found = source_mixing.mixture(documents).collect()
    assert len(found) == len(rows())
    assert found and sorted(found, key=str) == sorted(source_mixing.mixture(documents.repartition(5)).collect(), key=str)
    by_source = {}
    for r in found:
        assert r.taken in (0, r["size"], 2 * r["size"])
        by_source.setdefault((r.source_size, r.target), []).append(r)
    for (_, target), members in by_source.items():
        assert abs(sum(r.taken for r in members) - target) <= max(r["size"] for r in members)
    assert sum(target for _, target in by_source) == pytest.approx(1.5 * sum(r["size"] for r in found))
    mixed = source_mixing.mix_documents(documents)
    assert mixed.columns == documents.columns
    words = mixed.filter("text is not null").select("text").collect()
    assert sum(len(WORD.findall(r.text)) for r in words) == sum(r.taken for r in found)


@pytest.mark.parametrize("copies", [1, 2, 1000])
def test_mixture_takes_a_part_of_equal_documents(spark, copies):
    """One document repeated, made up for the test, beside two sources without repeats."""
    table = [(1, "a", "one two three four five six seven eight nine ten")] * copies + [
        (i, "b" if i % 2 else "c", "word " * (i % 9)) for i in range(2, 400)]
    docs = spark.createDataFrame(table, "doc_id bigint, source string, text string").repartition(7)
    found = source_mixing.mixture(docs).collect()
    repeated = [r for r in found if r.doc_id == 1]
    assert len(found) == len(table) and {r.taken // r["size"] for r in repeated} <= {0, 1, 2}
    assert abs(sum(r.taken for r in repeated) - repeated[0].target) <= 5
    assert source_mixing.mix_documents(docs).filter("doc_id = 1").count() * 10 == sum(r.taken for r in repeated)


def test_neighbour_vote_on_held_out_documents(spark):
    draw = random.Random(1)
    good = lambda: " ".join(draw.choices(["river", "mountain", "letter", "friend", "garden", "winter"], k=60)) + "."
    bad = lambda: " ".join(draw.choices(["$$$", "WIN", "NOW", "!!!", "###", "FREE"], k=60))
    texts = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame([*texts, (None, None, None), (999, "", None)], "doc_id bigint, text string, quality int")
    model = neighbour_vote.fit_vote(table.select("doc_id", "text"), table.filter(~neighbour_vote.held_out(F.col("doc_id"))))
    scored = neighbour_vote.score_documents(table, model).collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == r.quality for r in scored if r.quality is not None)
    none = neighbour_vote.fit_vote(table.select("doc_id", "text"), table.limit(0))
    assert {r.score for r in neighbour_vote.score_documents(table, none).collect()} == {0.5}


def test_empty_tables(spark, documents, scratch):
    empty = documents.limit(0)
    assert line_cleaning.measure_documents(empty).count() == 0
    assert fingerprint_dedup.near_duplicate_groups(empty).count() == 0
    assert source_mixing.mixture(empty).count() == 0
    assert piece_encoding.encode_documents(empty).count() == 0
    token_tables.write_tokens(empty, f"{scratch}/none")
    assert token_tables.with_starts(token_tables.read_tokens(spark, f"{scratch}/none").drop("token_ids")).count() == 0
