"""Every corpus operator against a brute-force version, the tokenizer
libraries, or an exact round trip.  All texts are made up for the tests."""

import base64
import collections
import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import zstandard
from tokenizers import Tokenizer

from cinerank.llm import (encoding, exact_copies, linear, near_copies, packing, quality, rules,
                          surrogates, token_counts, token_files, toxicity)
from cinerank.llm.bpe import ByteEncoder, WordEncoder

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS = "the quick brown fox jumps over lazy dogs while seven old wizards mix jade potions".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, 14, n), rng.integers(0, 99, n)))


LONG = prose(1, 6000)
ODD = [None, "", " ", "  a  b\n\n c ", "aaaaaaaa", "it's <|endoftext|> x<|startoftext|>", "ΣΑΣ İé x́",
       "日本語 テキスト 😀", "a  b   c ", "x" * 3000, LONG, LONG, "<s> 12,345.", "tab\tline\r\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "extra") for i, text in enumerate(ODD)]
    rows += [(i + 100, prose(i, 40), None) for i in range(30)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def library_ids(name: str, texts: dict) -> dict:
    library = Tokenizer.from_file(os.path.join(FOLDER, name))
    return {i: library.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def test_encoding_matches_the_library_and_decodes(docs, texts, nothing):
    encoder = ByteEncoder(os.path.join(FOLDER, "byte_bpe_50k.json"))
    expected = library_ids("byte_bpe_50k.json", texts)
    rows = encoding.encode_and_decode(docs, encoder).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, "<u4").tolist() == expected[row.doc_id]
        assert row.decoded == texts[row.doc_id]
    assert encoding.encode_and_decode(nothing, encoder).count() == 0


def test_token_counts_match_the_library(docs, texts, nothing):
    model = os.path.join(FOLDER, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in token_counts.token_counts(docs, model, 50).collect():
        text = texts[row.doc_id]
        assert row.n_tokens == len(library.encode(text)), repr(text[:40])
        assert row.n_bytes == len(text.encode()) and row.over_limit == (row.n_tokens > 50)
    assert token_counts.token_counts(nothing, model, 50).count() == 0


def test_token_files_read_back(spark, docs, texts, nothing, scratch):
    encoder = WordEncoder(os.path.join(FOLDER, "word_bpe_49k.json"))
    token_files.write_token_files(docs, encoder, 2, f"{scratch}/tokens")
    expected, start = library_ids("word_bpe_49k.json", texts), 0
    rows = token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == sorted(texts)
    for row in rows:
        ids = np.array([*expected[row.doc_id], 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    token_files.write_token_files(nothing, encoder, 2, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_single_tokens_are_read_from_the_files(spark, docs, texts, scratch):
    token_files.write_token_files(docs, WordEncoder(os.path.join(FOLDER, "word_bpe_49k.json")), 2,
                                  f"{scratch}/tokens")
    expected = {i: [*ids, 2] for i, ids in library_ids("word_bpe_49k.json", texts).items()}
    inside = [(i, place) for i, ids in expected.items() for place in {0, len(ids) // 2, len(ids) - 1}]
    outside = [(0, -1), (3, len(expected[3])), (-7, 0), (None, 0), (1, None), inside[0]]
    wanted = spark.createDataFrame(inside + outside, "doc_id long, place long")
    rows = token_files.look_up_tokens(spark, f"{scratch}/tokens", wanted).collect()
    assert sorted(map(tuple, rows)) == sorted((i, place, expected[i][place]) for i, place in inside)
    assert token_files.look_up_tokens(spark, f"{scratch}/tokens", wanted.limit(0)).count() == 0


def test_any_token_of_a_segment_can_be_read():
    ids = np.random.default_rng(3).choice([1, 255, 256, 40_000, 70_000, 1 << 31], 5000).astype(np.uint32)
    levels = token_files.to_levels(ids)
    for at in (np.arange(5000), np.array([4999, 0, 77, 77]), np.array([], int)):
        assert token_files.read_tokens(levels, at).tolist() == ids[at].tolist()


def test_packing_is_gapless_and_tight(spark, docs, texts, nothing):
    encoder = WordEncoder(os.path.join(FOLDER, "word_bpe_49k.json"))
    pieces = packing.cut_pieces(encoding.encode(docs, encoder).filter("length(ids) > 0"), 256)
    rows = packing.pack(pieces, 256).collect()
    expected, got, sequences = library_ids("word_bpe_49k.json", texts), {}, collections.defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        got.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, "<u4").tolist())
        sequences[row.sequence_id].append((row.offset, row.length))
    assert got == {i: ids for i, ids in expected.items() if ids}
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) <= sum(map(len, got.values())) / 256 * 1.05 + 1
    assert packing.pack(pieces.limit(0), 256).count() == 0


def test_packing_plan_uses_every_piece_once():
    histogram = {100: 7, 60: 11, 40: 9, 30: 3, 7: 50}
    used = collections.Counter()
    for times, filling in packing.plan_sequences(histogram, 100):
        assert sum(filling) <= 100
        for length in filling:
            used[length] += times
    assert used == histogram


@pytest.mark.parametrize("copies", [1, 60, 1_000_000])
def test_packing_plan_finds_full_sequences(copies):
    # Three full sequences; best fit and the fullest first filling both need a fourth.
    lengths = [1248, 400, 400, 600, 764, 684, 200, 900, 948]
    histogram = {n: copies * k for n, k in collections.Counter(lengths).items()}
    plan = packing.plan_sequences(histogram, 2048)
    assert sum(times for times, _ in plan) == 3 * copies


def test_exact_copies_match_grouping_by_text(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "BLOCK", 16)  # so that short texts have many blocks
    base = ["a b", "a  b", "a\tb", None, "", "x" * 16, "x" * 17, prose(2, 30), prose(2, 29),
            prose(2, 30).replace(" ", "\n"), "é" * 20]
    rows = [(i, base[i % len(base)], i) for i in range(40)] + [(None, "a b", 0), (39, base[39 % 11], 0)]
    norm = lambda text: re.sub("[\x20\x09-\x0D]+", " ", text or "")
    groups = collections.defaultdict(list)
    for i, text, _ in rows:
        groups[norm(text)].append(i)
    frame = spark.createDataFrame(rows, "doc_id long, text string, kept long")
    result = exact_copies.exact_copies(frame).collect()
    digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    assert len(result) == len(rows) and sum(row.kept for row in result) == len(groups)
    for row in result:
        ids = digest[row.text_sha256]
        assert row.keep_id == min(i for i in ids if i is not None) and row.group_size == len(ids)
        assert not row.kept or row.doc_id == row.keep_id
    left = exact_copies.drop_copies(frame)
    assert left.columns == frame.columns and left.count() == len(groups)
    assert exact_copies.exact_copies(frame.limit(0)).count() == 0


def brute_components(texts: dict, n: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0D]+", text.lower())
        sets[i] = {tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    label, changed = {i: i for i in sets}, True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if label[b] < label[a] and both and 100 * both >= percent * len(sets[a] | sets[b]):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("rows_in_block", [1024, 4])
def test_near_copies_match_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(near_copies, "ROWS", rows_in_block)
    texts = {0: "", 1: "one two", 2: "One  TWO", 3: "one", 4: None or ""}
    rng = np.random.default_rng(5)
    for i in range(60):  # copies of four texts with one to three changed words
        words = prose(i % 4, 60 + 40 * (i % 4)).split()
        for place in rng.integers(0, len(words), 1 + i % 3):
            words[place] = f"new{i}x{place}"
        texts[10 + i] = " ".join(words)
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()],
                                  "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(frame).collect()}
    expected = brute_components(texts, 4, 85)
    assert got == expected and len({label for _, label in expected.values()}) < len(texts) - 10
    assert near_copies.near_copies(frame.limit(0)).count() == 0


def test_near_copies_ship_little_beside_the_shingles(spark):
    frame = spark.createDataFrame([(1, LONG), (2, LONG + " end"), (3, prose(3, 900))], "doc_id long, text string")
    cells = near_copies.column_blocks(frame, 4, 100_000).toPandas()  # about one shingle of a set in each
    sent = sum(cells[name].map(len).sum() for name in ("keys", "counts", "grams"))
    assert set(cells) == {"column", "keys", "counts", "grams"} and sent <= 17 * cells["grams"].map(len).sum() / 8
    one = near_copies.column_blocks(frame, 4, 1).toPandas()  # thousands of a set in one column
    assert sum(sum(counts) for counts in one["counts"]) == one["grams"].map(len).sum() / 8
    got = {r.doc_id: r.component_id for r in near_copies.near_copies(frame).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_encoder_forgets_words_before_they_fill_a_worker():
    encoder = WordEncoder(os.path.join(FOLDER, "word_bpe_49k.json"))
    for first in "abc":
        encoder.encode(pa.array([" ".join(first + chr(0x4E00 + i // 500) + chr(0x4E00 + i % 500)
                                          for i in range(210_000))]))
    assert len(encoder.slots) <= 420_000


def test_surrogates_hide_and_keep_apart(spark):
    # Made-up persons, numbers and secrets.
    rows = [(1, "Mr. John Smith wrote to Mrs. Anna Smith, jo.s@mail.example.org or JO.S@mail.example.org."),
            (2, "Call +1 (644) 555-7859 or +1-644-555-7859; card 4111 1111 1111 1111, 4111111111111111."),
            (3, "Г-н Иванов, 10.1.2.3, password=abcdef0123456789"), (4, None), (5, ""),
            (6, "In 2001 we paid 12,345.67 for 3.14 a piece @ home, version 1.2.3.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'k' as kind")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    for secret in ("Smith", "Anna", "jo.s@", "555", "4111 1111", "Иванов", "10.1.2.3", "abcdef0123"):
        assert all(secret not in (text or "") for text in out.values()), secret
    assert (out[4], out[5], out[6]) == (None, "", rows[5][1])
    names = re.findall(r"Mrs?\. (\w+) (\w+)", out[1])
    assert names[0][1] == names[1][1] and names[0][0] != names[1][0] and names[1][0].endswith("na")
    mails = re.findall(r"\S+@\S+org", out[1])
    assert mails[0].lower() == mails[1].lower() and mails[0] != mails[1]
    digits = [re.sub(r"\D", "", part) for part in re.split(r" or |; card |, ", out[2])]
    assert digits[0] == digits[1] and digits[0].startswith("1") and digits[2] == digits[3]
    assert surrogates.replace_personal_data(frame.limit(0), "key").count() == 0


def test_names_without_a_title_get_the_same_stand_in(spark):
    # Made-up persons.
    rows = [(1, "Mr John Smith came. Later Smith said: John's SMITH-led smith, Smithers."),
            (2, "Smith and John stay where no title tells that they are persons: 10.1.2.3."),
            (3, "Mr O'Brien's car. O'Brien drove; Mr Smith's did not.")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    given, surname = re.search(r"Mr (\w+) (\w+) came", out[1]).groups()
    assert out[1].endswith(f"Later {surname} said: {given}'s {surname.upper()}-led smith, Smithers.")
    assert out[2].startswith("Smith and John stay")
    other = re.match(r"Mr (\w+)'s", out[3])[1]
    assert out[3] == f"Mr {other}'s car. {other} drove; Mr {surname}'s did not." and other != surname


def test_phone_numbers_of_all_forms_are_replaced_and_figures_stay(spark):
    # Made-up phone numbers.
    phones = ["+14155550123", "+1 415 555 0123", "+33 6 12 34 56 78", "030 12345678", "06 12 34 56 78",
              "(030) 1234567", "089/12345678", "12 34 56 78", "495 123-45-67", "912-345-678"]
    figures = ["12 345 678", "1 000 000 000", "2001 2002 2003", "1999-2005", "01.02.2003", "10000000",
               "01-02-2003 12:30", "2021-03-04 05:06", "10 20 30 40 50 60", "12345-6789", "3.14159 2.71828"]
    frame = spark.createDataFrame([(i, f"It is {text}, they say.") for i, text in
                                   enumerate(phones + figures)], "doc_id long, text string")
    out = {r.doc_id: r.text[6:-11] for r in surrogates.replace_personal_data(frame, "key").collect()}
    for i, text in enumerate(phones):
        assert out[i] != text and re.sub(r"\d", "0", out[i]) == re.sub(r"\d", "0", text), text
    assert [out[i + len(phones)] for i in range(len(figures))] == figures
    assert out[0] == out[1].replace(" ", "") and out[0].startswith("+1") and out[2].startswith("+33")


def test_colliding_stand_ins_are_drawn_again(spark):
    values = spark.createDataFrame([("social", f"{i:03d}-00-0000", f"{i:03d}000000") for i in range(300)],
                                   "kind string, value string, form string")
    codes = surrogates.choose_codes(values, "key")
    assert codes.select("code").distinct().count() == 300


def test_names_never_run_out(spark):
    # Made-up surnames, more than four syllables can tell apart, and a blank to fill in.
    values = spark.range(70_000).selectExpr(
        "'surname' as kind", "concat('Q', translate(id, '0123456789', 'abcdefghij')) as value")
    values = values.union(spark.sql("select 'secret', '________'"))
    values = values.selectExpr("kind", "value", "if(kind = 'secret', value, lower(value)) as form")
    codes = surrogates.choose_codes(values, "key").join(values, ["kind", "form"])
    made = codes.select(surrogates.stand_in(*map(codes.__getitem__, ("kind", "value", "code"))))
    assert made.distinct().count() == 70_001


def test_quality_rules_count_and_judge(spark):
    sentence = prose(8, 300)
    rows = [(1, sentence), (2, "word " * 100), (3, None), (4, "a # b\n\na # b\nc & d"),
            (5, os.urandom(3000).hex()[:10] + " x " * 3)]
    got = {r.doc_id: r for r in rules.quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1].kept and got[1].n_words == 300 and got[1].n_repeat_words == 0
    assert got[2].base_failed and got[2].n_repeat_words == 100 and not got[2].kept
    assert got[3].n_words == 0 and got[3].base_failed
    assert (got[4].n_symbols, got[4].n_dup_lines, got[4].word_chars) == (3, 1, 9)


def test_noise_after_the_last_full_chunk_counts():
    # Made-up prose and encoded noise, together within the band for their length.
    noise = base64.b64encode(np.random.default_rng(4).bytes(3064))[:4086]
    compressor = zstandard.ZstdCompressor(level=3)
    text = LONG.encode()[:4096]
    assert rules.in_band(text + noise, compressor)
    assert not rules.compresses_like_prose(text + noise, compressor)
    assert rules.compresses_like_prose(LONG.encode()[:8182], compressor)


def test_repeated_windows_count_each_word_once():
    words = b"a b c d e f a b c d e f z".split()
    assert rules.repeated_words(words) == 12 and rules.repeated_words(words[:6]) == 0


def test_presence_of_frequent_words_takes_little_memory():
    texts = pa.array([prose(seed, 400) for seed in range(1000)] + [None, "", "unknown"])
    chosen = np.unique(np.concatenate([linear.word_features(f"{word}{n}") for word in WORDS for n in range(99)]))
    presence = linear.Presence(chosen)
    presence.of_texts(texts[:10])
    tracemalloc.start()
    x = presence.of_texts(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    for row in (0, 500, 1000, 1001, 1002):
        held = {f for word in (texts[row].as_py() or "").split() for f in linear.word_features(word)}
        assert x[row].tolist() == [float(f in held) for f in chosen.tolist()]
    assert peak < 32e6, "about 80 bytes for each of 400,000 words"


def test_toxicity_chain_learns_held_out_documents(spark):
    # Made-up abuse: two invented words, one of which also marks poor texts.
    rows, labels = [], []
    for i in range(400):
        bad = ["", " you blarg and snorf", " grumpfel"][i % 3]
        rows.append((i, prose(i, 50) + bad, "x"))
        if i < 300:
            labels.append((i, int(i % 3 < 2), int(i % 3 > 0)))
    docs = spark.createDataFrame([*rows, (900, None, "x")], "doc_id long, text string, is_toxic string")
    labels = spark.createDataFrame([*labels, (5, 1, None), (5, 0, 1)], "doc_id long, quality int, toxic int")
    chain = toxicity.fit_chain(toxicity.labelled(labels, 1000), docs)
    scored = toxicity.toxicity(docs, chain)
    assert scored.columns == ["doc_id", "quality_probability", "toxic_probability", "is_toxic"]
    got = {r.doc_id: r.is_toxic for r in scored.collect()}
    assert all(got[i] == (i % 3 > 0) for i in range(300, 400)) and got[900] is False
    assert toxicity.drop_toxic(docs, chain).columns == docs.columns
    assert toxicity.toxicity(docs.limit(0), chain).count() == 0
    none = toxicity.fit_chain(toxicity.labelled(labels.limit(0), 1000), docs)
    assert toxicity.toxicity(docs, none).filter("is_toxic").count() == 0


def test_chain_equals_its_models_one_after_the_other(spark):
    docs = spark.createDataFrame([(i, prose(i, 20) + " odd" * (i % 2)) for i in range(80)],
                                 "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 as int) quality", "cast(doc_id % 4 = 1 as int) toxic")
    chain = toxicity.fit_chain(toxicity.labelled(labels, 100), docs)
    for row in toxicity.toxicity(docs, chain).join(docs, "doc_id").limit(9).collect():
        seen = {feature for word in row.text.split() for feature in linear.word_features(word)}
        x = [float(feature in seen) for feature in chain.presence.column]
        for weights in chain.models:
            x.append(1 / (1 + np.exp(-(np.dot(x, weights[:-1]) + weights[-1]))))
        assert np.allclose(x[-2:], [row.quality_probability, row.toxic_probability], atol=1e-4)


def test_rows_that_share_an_id_are_told_apart(spark):
    one, two = prose(50, 60), prose(51, 60)
    rows = [(1, one, "a", 1), (2, one + " more", "b", 2), (2, two, "c", 3), (3, None, "d", 4), (None, two, "e", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _found long")
    assert {r["_id"] for r in near_copies.drop_near_copies(docs).collect()} == {"a", "c", "d"}
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns and {r["_id"] for r in left.collect()} == {"a", "b", "c", "d"}
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0


def test_parts_of_names_are_not_replaced_inside_others(spark):
    # Made-up persons and numbers; the last number has a wrong check digit.
    rows = [(1, "Mr John Johnson came. Later Johnson left.", "x", "y"), (2, "Dr. Anna Roe, Κυρία Παππά.", "x", "y"),
            (3, "Cards 4111111111111111 and 4111111111111112.", "x", "y"), (4, "Only 4111111111111112.", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row string, codes string")
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    given, surname, again = re.fullmatch(r"Mr (\w+) (\w+) came\. Later (\w+) left\.", out[1]).groups()
    assert surname == again and not {"John", "Johnson", "son"} & {given, surname, surname[-3:]}
    greek = re.fullmatch(r"Dr\. (?!Anna)\w+ (?!Roe)\w+, Κυρία (\w+)\.", out[2])[1]
    assert greek != "Παππά" and all("α" <= c <= "ω" for c in greek[1:])
    assert out[3].endswith(" and 4111111111111112.") and "4111111111111111" not in out[3]
    assert out[4] == rows[3][1]


def test_quality_classifier_tells_junk_from_prose(spark):
    rows = [(i, prose(i, 80) + ".") for i in range(150)]
    rows += [(1000 + i, " ".join(w + "***" for w in prose(i, 80).split())) for i in range(50)]
    docs = spark.createDataFrame([*rows, (5000, None)], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in quality.quality_scores(docs).collect()}
    assert not got[5000] and sum(got[i] != (i < 1000) for i, _ in rows) <= 4
    assert quality.quality_scores(docs.limit(0)).count() == 0
