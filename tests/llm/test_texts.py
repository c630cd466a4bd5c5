"""Operators on texts against the plain definition of what they compute. All texts are made up."""

import itertools
import os
import random
import re
import weakref
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from tablemirror.llm import hash_filter, languages, mixing, pieces, private_data, repeated_bytes, scratch, similar_documents, similar_paragraphs, token_files
from tablemirror.llm.word_ids import WordIds
from tablemirror.llm.worker_cache import held, release
from pyspark.sql import functions as F

FOLDER = Path(os.environ["TOKENIZER_DIR"])
ODD = [None, "", " ", "\n", "a", "A ", "a  b", "É, é.", "don't stop", "a\x1fb", "x" * 500, "Σας ΣΑΣ", "<|endoftext|>", "a <|endoftext|> b", "Ab<|startoftext|>c d", "1,2 3.4!", "😀 ok", "\ta\r\nb"]


def table(spark, texts, extra=False):
    rows = [(i, t, "left over") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component string")
    return df if extra else df.drop("component")


def test_word_cache_equals_whole_encoding():
    json = (FOLDER / "word_bpe_49k.json").read_text(encoding="utf-8")
    plain = Tokenizer.from_str(json)
    words = WordIds(json)
    for text in [t or "" for t in ODD] * 2:
        assert np.frombuffer(words.encode(text), np.uint16).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_blocks_decode_from_any_checkpoint():
    ids = (np.random.default_rng(0).zipf(1.3, 1_300_000) % 49_000).astype(np.uint16)
    table_, blocks = token_files.encode_segment(ids)
    assert (token_files.decode_segment(table_, blocks) == ids).all()
    freq = np.frombuffer(zlib.decompress(table_), "<u4").astype(np.uint64)
    symbols = np.repeat(np.arange(1 << 16, dtype=np.uint16), freq.astype(np.int64))
    step = token_files.CHECK_STEPS * token_files.LANES
    assert (token_files.decode_block(blocks[0], freq, token_files.starts(freq), symbols, 1, 2) == ids[step : 2 * step]).all()
    damaged = blocks[0][:-1] + bytes([blocks[0][-1] ^ 1])
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_block(damaged, freq, token_files.starts(freq), symbols)


@pytest.mark.parametrize("texts", [ODD, []])
def test_token_files_round_trip(spark, tmp_path, texts):
    json = (FOLDER / "word_bpe_49k.json").read_text(encoding="utf-8")
    token_files.write_token_files(table(spark, texts, extra=True), json, str(tmp_path / "ids"))
    plain = Tokenizer.from_str(json)
    start, expected = 0, []
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.read_token_files(spark, str(tmp_path / "ids")).select("doc_id", "start", "ids").orderBy("doc_id").collect()
    assert [(r[0], r[1], bytes(r[2])) for r in found] == expected


def test_pieces_are_the_best_path_and_decode(spark):
    model = (FOLDER / "piece_bpe_32k.model").read_bytes()
    own = pieces.PieceIds(model)
    rnd = random.Random(1)
    texts = [t or "" for t in ODD] + ["".join(rnd.choice("a  b\n\ntheing\t éß😀.,") for _ in range(rnd.randrange(50))) for _ in range(300)] + ["a" * 700, " " * 300]

    def best(text):
        score = {0: 0}
        for i, j in itertools.product(range(len(text)), range(1, own.longest + 1)):
            if i + j <= len(text):
                known = own.pieces.get(text[i : i + j])
                value = known[0] if known else own.unknown if j == 1 else None
                if value is not None:
                    score[i + j] = max(score.get(i + j, -(1 << 60)), score[i] + value)
        return score[len(text)]

    costs = {i: s for s, i in filter(None, own.pieces.values())}
    for text in texts:
        ids = np.frombuffer(own.encode(text), np.uint16)
        assert own.decode(ids) == text
        marked = "▁" + text.replace(" ", "▁") if text else ""
        unknown = [c for c in marked if not own.pieces.get(c)]
        byte_ids = sum(len(c.encode()) for c in unknown if c)
        if not unknown:
            assert sum(costs[i] for i in ids.tolist()) == best(marked), (text, byte_ids)
    docs = table(spark, ODD, extra=True)
    back = pieces.decode_pieces(pieces.encode_pieces(docs, model), model).orderBy("doc_id").collect()
    assert [r.text for r in back] == [t or "" for t in ODD]
    assert SentencePieceProcessor(model_proto=model).decode(back[7].piece_ids) == ODD[7]


def test_marginals_equal_step_by_step_messages():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 3, 200, 64, 65, 5])
    emissions, transitions = rng.random((lengths.sum(), 3)) + 0.01, rng.random((3, 3)) + 0.05
    found, at = languages.marginals(emissions, transitions, lengths), 0
    for n in lengths:
        x, ahead, v = emissions[at : at + n], [], np.full(3, 1 / 3)
        for row in x:
            v = (v @ transitions) * row
            ahead.append(v := v / v.sum())
        back = np.ones(3)
        for t in range(n - 1, -1, -1):
            both = ahead[t] * back
            assert np.allclose(found[at + t], both / both.sum())
            back = transitions @ (x[t] * back)
            back /= back.sum()
        at += n


def test_languages_of_whole_and_mixed_texts(spark):
    rnd = random.Random(2)
    make = {"aa": lambda: "".join(rnd.choice(["ka", "lo", "mi"]) for _ in range(3)), "bb": lambda: "".join(rnd.choice(["sch", "tz", "un"]) for _ in range(3))}
    model = languages.fit([(" ".join(f() for _ in range(60)), lang) for lang, f in make.items() for _ in range(30)])
    texts = [" ".join(make["aa"]() for _ in range(30)), " ".join(make["bb"]() for _ in range(90)), None, "", "12 !!", " ".join([make["aa"]() for _ in range(20)] + [make["bb"]() for _ in range(25)])]
    rows = languages.identify_languages(table(spark, texts, extra=True), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und", "und", "bb"]
    assert [(s.first_word, s.n_words, s.lang) for s in rows[5].spans] == [(0, 20, "aa"), (20, 25, "bb")]


def test_identified_documents_stay_row_for_row(spark):
    rows = [(i, f"{word} " * 20, lang, None) for i, (word, lang) in enumerate([("kalomi", "aa"), ("schuntz", "bb")] * 10)]
    rows += [(None, "kalomi kalomi", None, "s"), (3, "schuntz", "aa", "s"), (3, "schuntz", "aa", "s"), (50, None, "aa", "s"), (51, "12", "aa", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = corpus_pipeline.identify_language(spark, docs, "")
    expected = [*rows[:20], (None, "kalomi kalomi", "aa", "s"), *[(3, "schuntz", "bb", "s")] * 2]
    assert found.columns == docs.columns and Counter(map(tuple, found.collect())) == Counter(expected)


def test_surrogates(spark):
    texts = [
        "Call Mr. John Smith at +1 (017) 555-7713 or 017-555-7713, mail Foo.Bar@x.com, foo.bar@X.com",
        "Frau Muster 4539 1488 0343 6467 and 4539148803436467; 1234567890123456; 10.0.0.1, v1.2.3.4.5, 12.5 kg in 2020",
        None, "", "nothing here", "nothing here",
    ]  # invented people and numbers
    rows = private_data.replace_private_data(table(spark, texts, extra=True), "key").orderBy("doc_id").collect()
    new = [r.text for r in rows]
    assert new[2:] == texts[2:] and {r.component for r in rows} == {"left over"}
    phone, again = re.search(r"at \+1 \((\d{3})\) (\d{3}-\d{4}) or (\S+),", new[0]).group(1, 2), re.search(r"or (\S+),", new[0])[1]
    assert "-".join(phone) == again != "017-555-7713"
    mails = re.findall(r"\S+@[\w.]+", new[0])
    assert len(mails) == 2 and mails[0] == mails[1] and "foo" not in mails[0].lower()
    cards = re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", new[1])
    assert cards[0].replace(" ", "") == cards[1] != "4539148803436467" and cards[2] == "1234567890123456"
    assert "10.0.0.1" not in new[1] and new[1].endswith("v1.2.3.4.5, 12.5 kg in 2020")


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    draw = private_data.surrogate
    monkeypatch.setattr(private_data, "surrogate", lambda kind, entity, script, attempt, key: F.when(attempt == 0, "9.9.9.9").otherwise(draw(kind, entity, script, attempt, key)))
    surfaces = spark.createDataFrame([(f"1.1.1.{i}",) for i in range(20)], "surface string")
    found = [r.surrogate for r in private_data.surrogate_dictionary(surfaces, "k").collect()]
    assert len(set(found)) == 20 and "9.9.9.9" in found


def test_workers_keep_one_cache():
    """Words of an operator that ran before do not stay beside those of the next."""
    first = held(("languages", "key"), lambda: languages.WordRows(languages.Model(["en"], {}, np.zeros((1, 1)), np.ones((1, 1)))))
    gone = weakref.ref(first)
    del first
    encoder = pieces.piece_ids((FOLDER / "piece_bpe_32k.model").read_bytes())
    assert gone() is None and held(("pieces", hash((FOLDER / "piece_bpe_32k.model").read_bytes())), dict) is encoder


def test_workers_drop_their_cache_on_request():
    words = held(("languages", "other key"), lambda: languages.WordRows(languages.Model(["en"], {}, np.zeros((1, 1)), np.ones((1, 1)))))
    gone = weakref.ref(words)
    del words
    release()
    assert gone() is None


def test_stored_tables_are_made_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows], pa.int64())], ["n"])

    before = spark.conf.get(scratch.BATCH_SETTING)
    found = scratch.stored(spark.range(0, 9000, 1, 1).mapInArrow(sizes, "n long"), "sizes")
    assert [r.n for r in found.orderBy("n").collect()] == [1000, 2000, 2000, 2000, 2000]
    assert spark.conf.get(scratch.BATCH_SETTING) == before


def test_a_full_word_cache_keeps_recent_words(monkeypatch):
    monkeypatch.setattr(pieces, "CACHED_WORDS", 8)
    own, searched = pieces.PieceIds((FOLDER / "piece_bpe_32k.model").read_bytes()), []
    search = own.search_word
    own.search_word = lambda text: searched.append(text) or search(text)
    for i in range(20):
        own.encode(f"often w{i}x")
        assert len(own) + len(own.older) <= 8
    assert searched.count("▁often") == 1


def brute_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else ({tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            same = len(sets[a] & sets[b])
            if same and 100 * same >= percent * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    return {(i, len(sets[i]), component[i]) for i in sets}


def test_similar_documents(spark):
    rnd, texts = random.Random(3), [*ODD, "a b", "b a", "a b"]
    vocabulary = [f"w{i}" for i in range(200)] + ["É"]
    for _ in range(12):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice([5, 20, 120]))]
        for _ in range(rnd.choice([1, 2, 7])):
            changed = base[:]
            for _ in range(rnd.choice([0, 0, 1, 2])):
                changed[rnd.randrange(len(changed))] = rnd.choice(vocabulary)
            texts.append(rnd.choice([" ", "\n"]).join(changed))
    found = similar_documents.similar_documents(table(spark, texts, extra=True), 3, 90).collect()
    assert {tuple(r) for r in found} == brute_components(enumerate(texts), 3, 90)


def test_no_documents(spark):
    empty = table(spark, [])
    assert similar_documents.similar_documents(empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(empty).count() == 0
    assert similar_paragraphs.remove_similar_paragraphs(empty).count() == 0
    assert private_data.replace_private_data(empty, "k").count() == 0


@pytest.mark.parametrize("crowded", [False, True])
def test_repeated_bytes(spark, monkeypatch, crowded):
    def nothing(batches):
        """No task may gather the stretches of a crowded anchor."""
        assert not sum(batch.num_rows for batch in batches)
        yield from ()

    if crowded:
        monkeypatch.setattr(repeated_bytes, "STRETCHES", 1)
        monkeypatch.setattr(repeated_bytes, "repeated_windows", nothing)
    rnd = random.Random(4)
    text = lambda n: "".join(rnd.choice("abcdé fgh") for _ in range(n))
    shared = text(700)
    texts = [None, "", text(399), text(50) + shared + text(80), shared[100:600] + text(30), text(20) + shared[:420], "ab" * 600, shared]
    data = [(t or "").encode() for t in texts]
    windows = Counter(d[k : k + 400] for d in data for k in range(len(d) - 399))
    expected = set()
    for i, d in enumerate(data):
        gone = {x for k in range(len(d) - 399) if windows[d[k : k + 400]] > 1 for x in range(k, k + 400)}
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        expected.add((i, len(d), len(gone), sum(k - 1 not in gone for k in gone), sha256(kept).hexdigest()))
    assert {tuple(r) for r in repeated_bytes.remove_repeated_bytes(table(spark, texts, extra=True)).drop("kept").collect()} == expected


def test_repeated_texts_are_sent_once(spark, monkeypatch):
    """Copies add no text to what is compared."""
    tables, write = [], repeated_bytes.stored
    monkeypatch.setattr(repeated_bytes, "stored", lambda df, label: tables.append(write(df, label)) or tables[-1])
    rnd = random.Random(6)
    shared, one, other = ("".join(rnd.choice("abcd fgh") for _ in range(700)) for _ in range(3))
    rows = repeated_bytes.remove_repeated_bytes(table(spark, [one + shared] * 5 + [other + shared] * 5)).collect()
    assert [r.n_removed for r in rows] == [1400] * 10
    sent = [bytes(r.text) for t in tables if "text" in t.columns for r in t.collect()]
    assert len(sent) == len(set(sent)) > 0


def test_similar_paragraphs(spark):
    passage = " ".join(f"word{i}" for i in range(30)) + "."
    texts = [f"Own words. {passage} More.\nEnd", f"Other. {passage.replace('word29', 'x')}\nshort.", None, "", " ".join(f"new{i}" for i in range(12))]
    own = " ".join(f"own{i}" for i in range(20)) + ". "
    texts.append(f"{own}{passage.replace('word29', 'x')}\nshort.")
    rows = similar_paragraphs.remove_similar_paragraphs(table(spark, texts, extra=True)).orderBy("doc_id").collect()
    # the second text's first line shares 25 of 31 shingles with the first text's, so it goes whole
    assert [r.text for r in rows] == [texts[0], "short.", *texts[2:5], f"{own}short."]


@pytest.mark.parametrize("most", [-1, 2])
def test_texts_are_shuffled_only_if_very_many_lose_parts(spark, monkeypatch, capsys, most):
    monkeypatch.setattr(similar_paragraphs, "BROADCAST_LOSERS", most)
    passage = " ".join(f"word{i}" for i in range(30)) + "\n"
    found = similar_paragraphs.remove_similar_paragraphs(table(spark, [f"{passage}a", f"b\n{passage}", None, f"c\n{passage}"]))
    assert [(r.text, r.n_removed) for r in found.orderBy("doc_id").collect()] == [(f"{passage}a", 0), ("b\n", 1), (None, 0), ("c\n", 1)]
    found.explain()
    assert ("Exchange hashpartitioning(doc_id" in capsys.readouterr().out) == (most < 0)


def test_repeated_paragraphs_go_whole(spark):
    """Also those of short sentences only, and near copies with the sentence that was changed."""
    short = "One two three. Four five six. Seven eight nine. Ten."
    long = " ".join(" ".join(f"s{i}w{j}" for j in range(10)) + "." for i in range(9))
    texts = [f"{short}\n{long}\nEnd", f"Start\n{short}\nEnd", f"Start\n{long.replace('s4w5', 'new')}\nEnd"]
    rows = similar_paragraphs.remove_similar_paragraphs(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "Start\nEnd", "Start\nEnd"]


def test_every_similar_pair_of_a_bucket_is_linked(spark, monkeypatch):
    """All parts share one band; two pairs of near copies are unlike its smallest member, wherever that is."""
    monkeypatch.setattr(similar_paragraphs, "BLOCK", 2)
    texts = [" ".join(f"{family}{i}" for i in range(40)) + end for family in "abc" for end in (" x", " y")]
    parts = spark.createDataFrame([(i, [7], t) for i, t in enumerate(texts)], "part long, bands array<long>, text string")
    assert {tuple(r) for r in similar_paragraphs.similar_parts(parts, 0.8).collect()} == {(1, 0), (3, 2), (5, 4)}


def test_only_parts_that_share_a_band_are_stored(spark, monkeypatch):
    tables, write = {}, similar_paragraphs.stored
    monkeypatch.setattr(similar_paragraphs, "stored", lambda df, label: tables.setdefault(label, []).append(write(df, label)) or tables[label][-1])
    shared = " ".join(f"same{i}" for i in range(30)) + "\n"
    texts = [" ".join(f"own{i}x{j}" for j in range(30)) + "\n" + (shared if i % 5 == 0 else "") for i in range(20)]
    rows = similar_paragraphs.remove_similar_paragraphs(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.replace(shared, "") if i else t for i, t in enumerate(texts)]
    assert [sorted(r.doc_id for r in t.collect()) for t in tables["text-parts"]] == [[0, 5, 10, 15], []]


def test_hash_filter_holds_all_its_hashes(spark, monkeypatch):
    monkeypatch.setattr(hash_filter, "TABLE_LOG2", 15)
    hashes = np.random.default_rng(3).integers(0, 1 << 64, 40_000, dtype=np.uint64)
    held, other = hashes[:20_000], hashes[20_000:]
    found = hash_filter.HashFilter(spark.createDataFrame([(h,) for h in held.view(np.int64).tolist()], "hash long"))
    assert found.log2 == 18
    assert found.may_hold(held).all()
    assert found.may_hold(other).mean() < 0.05


def test_blank_documents_have_no_parts(spark):
    texts = [" ".join(f"new{i}" for i in range(12)), " " * 20, " \t" * 9]
    rows = similar_paragraphs.remove_similar_paragraphs(table(spark, texts).coalesce(1)).orderBy("doc_id").collect()
    assert [(r.text, r.n_removed) for r in rows] == [(t, 0) for t in texts]


def test_mixing_redistributes_among_siblings_first(spark):
    # one branch has too little even when repeated: its sibling in the same language gets the rest
    rows = [(i, "a", "small") for i in range(10)] + [(100 + i, "a", "large") for i in range(400)] + [(1000 + i, "b", None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string")
    levels = [mixing.Level("lang", F.col("lang")), mixing.Level("source", F.col("source"))]
    found = mixing.mix_sources(docs, levels, F.lit(1), budget_share=400 / 810, most_epochs=2)
    used = {(r.lang, r.source): r.used for r in found.groupBy("lang", "source").agg(F.sum("epochs").alias("used")).collect()}
    assert used == {("a", "small"): 20, ("a", "large"): 180, ("b", None): 200}


def test_sketches_never_rule_out_similar_sets():
    """The bits that differ between two sketches are at most the shingles that only one set has."""
    rng = np.random.default_rng(3)
    for n in (1, 5, 80, 3000):
        common = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        a, b = (np.unique(np.append(common, rng.integers(0, 1 << 63, n // 9, dtype=np.uint64))) for _ in range(2))
        different = sum(bin(int(x) & (1 << 64) - 1).count("1") for x in similar_documents.sketch_of(a) ^ similar_documents.sketch_of(b))
        assert different <= len(np.setxor1d(a, b))
    assert not similar_documents.sketch_of(np.zeros(0, np.uint64)).any()


def test_very_long_mail_hosts(spark):
    # made up for the test: a host of half a million dots, with and without a top-level domain
    texts = ["write to ann@" + "a." * 500_000 + end for end in ("com", "1")]
    rows = private_data.replace_private_data(table(spark, texts), "key").orderBy("doc_id").collect()
    assert "ann@" not in rows[0].text and rows[1].text


def test_surrogates_keep_families_and_numbers_together(spark):
    # people and numbers made up for the test
    texts = ["Mr. John Smith, Mr. Smith, Mrs. Ann Smith, Mr. Paul Smith, Mr. John Miller", "+33 1 23 45 67 89, 01 23 45 67 89, 01.23.45.67.80",
             "+49 (0)30 1234567, 030/1234567, +34 612 345 678, 0711 123456", " ".join(f"Mr. A{chr(97 + i)}a Smith" for i in range(26))]
    new = [r.text for r in private_data.replace_private_data(table(spark, texts), "key").orderBy("doc_id").collect()]
    john, smith, ann, paul, miller = [n.split()[1:] for n in new[0].split(", ")]
    assert smith[0] == john[1] == ann[1] == paul[1] != miller[1] and john[0] != paul[0] and "Smith" not in new[0]
    a, b, c = ([x for x in n if x.isdigit()] for n in new[1].split(", "))
    assert new[1].startswith("+33 ") and a[2:] == b[1:] != c[1:] and b[0] == "0" and b != list("0123456789")
    a, b, c, d = (re.sub(r"\D", "", n) for n in new[2].split(", "))
    assert a == "49" + b and b[0] == "0" and b != "0301234567" and c[:2] == "34" and c != "34612345678" and d != "0711123456"
    assert len(set(re.findall(r"Mr\. (\S+)", new[3]))) == 26 and set(re.findall(r"Mr\. \S+ (\w+)", new[3])) == {smith[0]}
