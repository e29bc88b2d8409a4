"""The text operators on small rows: against plain Python, and on odd and empty tables."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import leaks, nearcopies
from tessera.llm.language import identify_language, train_context_trees
from tessera.llm.leaks import find_leaks, index_items, without_leaks
from tessera.llm.nearcopies import _parity_bits, _sharing_differences, differing_bits, near_copies, one_of_each_group
from tessera.llm.quality import base_failed, keep_good_texts, learn_decision_list, text_statistics
from tessera.llm.repeats import remove_repeats
from tessera.llm.scoring import score_texts
from tessera.llm.secrets import RULES, mask_secrets, scan_versions
from tessera.llm.textbytes import SpanHasher
from tessera.session import work_path

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "é"), (904, "x " * 3000)]
SCHEMA = "doc_id long, text string"


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def docs():
    """Made-up texts: random words, groups of near copies and a passage that many texts share."""
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    passage = " ".join(draw.choice(vocabulary) for _ in range(60))
    out = []
    for _ in range(20):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([1, 4, 9, 40, 150]))]
        for _ in range(draw.choice([1, 2, 3, 20])):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 25))):
                copy[draw.randrange(len(base))] = draw.choice(vocabulary)
            out.append(" ".join(copy))
    out += [" ".join(draw.choice(vocabulary) for _ in range(90)) + " " + passage for _ in range(40)]
    draw.shuffle(out)
    return [*enumerate(out), *ODD]


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def groups_by_brute_force(docs):
    """Number of n-grams and smallest linked key of every row, from comparing all pairs."""
    sets = {}
    for key, text in docs:
        w = words((text or "").lower())
        sets[key] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    least = {key: key for key in sets}

    def root(a):
        while least[a] != a:
            a = least[a]
        return a

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                least[y] = x
    return {k: (len(sets[k]), root(k)) for k in sets}


def variants_of_one_text():
    """Made-up copies of one text with few to many words changed, left out or added, so that many are linked only through others."""
    draw = random.Random(11)
    base = [f"w{draw.randrange(2000)}" for _ in range(160)]
    out = []
    for _ in range(250):
        copy = list(base)
        for _ in range(draw.randint(0, 14)):
            at = draw.randrange(len(copy))
            copy[at : at + draw.randint(0, 1)] = [f"n{draw.randrange(30)}"] * draw.randint(0, 1)
        out.append(" ".join(copy))
    return [*enumerate(out)]


@pytest.mark.parametrize("rows", [None, variants_of_one_text()], ids=["mixed", "variants"])
def test_near_copies_equal_brute_force(spark, docs, rows):
    rows = rows or docs
    found = near_copies(spark.createDataFrame(rows, SCHEMA), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_brute_force(rows)


def test_one_text_of_each_group_stays_with_all_columns(spark):
    text = " ".join(f"a{k}" for k in range(40))
    rows = spark.createDataFrame([(3, text, 1), (1, text + " b", 2), (2, "other words", 3), (4, None, 4)], SCHEMA + ", node int")
    assert sorted(r.doc_id for r in one_of_each_group(rows).collect()) == [1, 2, 4]
    assert one_of_each_group(rows).columns == rows.columns
    assert near_copies(empty(spark)).count() == 0


def test_one_row_of_a_group_stays_whatever_its_id(spark):
    """Made-up rows: repeated ones, two texts under one id, and near copies without an id."""
    text = " ".join(f"a{k}" for k in range(40))
    rows = [(5, text), (5, text), (None, text + " b"), (6, "an other text of some words"), (6, text + " c"), (None, "no id"), (None, "no id")]
    kept = one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(5, text), (6, "an other text of some words"), (0, "no id")])


def test_dropping_near_copies_stores_no_copy_of_the_texts(spark, docs):
    """The kept rows come straight from the input when every row has an id of its own."""
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(docs)], SCHEMA)
    groups = near_copies(rows, 5, 80).collect()
    folder = os.path.dirname(work_path(spark, "any")).removeprefix("file:")
    before = set(os.listdir(folder))
    kept = one_of_each_group(rows)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups})
    assert not [name for name in set(os.listdir(folder)) - before if name.startswith("numbered-texts")]


def test_near_copies_leave_no_work_tables(spark, docs):
    """Only the list of dropped rows stays, which the result still reads."""
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(docs + variants_of_one_text())], SCHEMA)
    folder = os.path.dirname(work_path(spark, "any")).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    one_of_each_group(rows).collect()
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before] == ["dropped-rows"]


def test_sets_are_gone_before_their_differences_are_joined(spark, monkeypatch):
    """The two take the most room, so they must not lie there together."""
    folder, seen = os.path.dirname(work_path(spark, "any")).removeprefix("file:"), []
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()

    def join(rows, percent):
        seen.append({name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before})
        return _sharing_differences(rows, percent)

    monkeypatch.setattr(nearcopies, "_sharing_differences", join)
    near_copies(spark.createDataFrame(variants_of_one_text(), SCHEMA), 4, 85).collect()
    assert [("differences" in names, "sets" in names) for names in seen] == [(True, False)]


def test_sets_that_share_common_differences_only_are_not_compared(spark):
    """Made-up sets: all differ from their group's text in the same 20 n-grams, and all but one in 80 more, which only two share."""
    rows = [(node, 20 if node == 9 else 100, key) for node in range(9, 60) for key in range(20)]
    rows += [(node, 100, 1000 * max(node, 11) + k) for node in range(10, 60) for k in range(80)]
    rows = [(1, node, node, differ, False, 20, 120, key) for node, differ, key in rows]
    rows = spark.createDataFrame(rows, "leader long, node long, component long, differ int, linked boolean, early int, size int, key long")
    assert [tuple(r) for r in _sharing_differences(rows, 80).collect()] == [(10, 11)]


def test_parity_bits_never_exceed_the_difference():
    draw = np.random.default_rng(8)
    for _ in range(50):
        x = draw.integers(0, 2**63, draw.integers(1, 900)).astype(np.uint64)
        y = np.concatenate((x[: draw.integers(0, len(x) + 1)], draw.integers(0, 2**63, draw.integers(0, 300)).astype(np.uint64)))
        bits = _parity_bits(np.concatenate((np.unique(x), np.unique(y))), np.array([0, len(np.unique(x)), len(np.unique(x)) + len(np.unique(y))]))
        assert differing_bits(*bits) <= len(np.setxor1d(x, y))
    x, y = (np.sort(draw.integers(0, 2**63, 500).astype(np.uint64)) for _ in range(2))
    assert differing_bits(*_parity_bits(np.concatenate((x, y)), np.array([0, 500, 1000]))) > 300


def test_repeated_strings_equal_brute_force(spark, docs):
    rows = [*docs[:120], *ODD, (905, "ab" * 150), (906, "a" * 99), (907, docs[0][1])]
    rows = list({key: (key, text) for key, text in rows}.values())
    seen, expected = set(), {}
    for key, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = b"1" * 100
            seen.add(raw[k : k + 100])
        kept = bytes(c for c, g in zip(raw, gone) if not g)
        expected[key] = (len(raw), len(raw) - len(kept), len(re.findall(b"1+", bytes(gone))), kept)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    assert remove_repeats(empty(spark)).count() == 0


def test_repeated_and_missing_keys_lose_no_string(spark):
    """Made-up rows: a repeated one, two texts under one key, and rows without a key."""
    a, b, c = ("".join(chr(97 + (k * k * step) % 26) + str(k) for k in range(80)) for step in (1, 3, 5))
    rows = [(5, a), (5, a), (6, b), (6, "-" + b), (None, a), (None, c), (None, c)]
    found = [(r.doc_id, r.n_bytes, bytes(r.kept).decode()) for r in remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert found.count((5, len(a), a)) == 2 and found.count((None, len(c), c)) == 2
    assert (None, len(a), "") in found
    assert sorted(len(kept) for key, _, kept in found if key == 6) in ([0, len(b) + 1], [1, len(b)])


def test_leaks_survive_small_edits_only(spark):
    draw = random.Random(2)
    item = "".join(draw.choice("abcdefg ") for _ in range(150))
    edited = item[:40] + "x" + item[41:90] + item[91:]
    garbled = "".join(c if k % 9 else "#" for k, c in enumerate(item))
    rows = [(1, "before " + item.upper()), (2, "so " + edited + " on"), (3, garbled), (4, item[:60]), *ODD]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in find_leaks(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)} and found[1, 7] == 0
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {3, 4, *(k for k, _ in ODD)}
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_leaks_of_quotes_from_every_byte_of_an_item(spark):
    """Quotes of 80 bytes, as they are and with five edits, are found wherever they begin; those with eight are not."""
    draw = random.Random(4)
    item = "".join(draw.choice("abcdefghij ") for _ in range(230))
    changed = lambda quote, places: "".join("#" if k in places else c for k, c in enumerate(quote))
    rows = []
    for at in range(len(item) - 79):
        quote = item[at : at + 80]
        versions = (quote, changed(quote, {6, 22, 38, 54, 70}), changed(quote, range(4, 80, 10)))
        rows += [(10 * at + k, f"{'<' * 30}{text}{'>' * 30}") for k, text in enumerate(versions)]
    found = find_leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.edits for r in found} == {10 * at + k: 5 * k for at in range(len(item) - 79) for k in (0, 1)}


def test_items_with_a_common_phrase_are_searched_in_shares(monkeypatch):
    """Made-up items that all begin with one prompt: the passages are the same, however few pairs are held at once."""
    draw = random.Random(9)
    prompt = "".join(draw.choice("abcdefghij ") for _ in range(99))
    items = index_items([(k, prompt + "".join(draw.choice("klmnop") for _ in range(60))) for k in range(200)])
    texts = pa.array(["x" * 50 + prompt + "y" * 50, None, "nothing of it", prompt * 5])

    def found():
        return {tuple(map(int, hit)) for rows in leaks._passages(texts, items, SpanHasher()) for hit in zip(*rows)}

    whole = found()
    assert {(row, item) for row, item, *_ in whole} == {(row, item) for row in (0, 3) for item in range(200)}
    monkeypatch.setattr(leaks, "MOST_PAIRS", 5000)
    assert found() == whole


def test_language_of_held_out_texts(spark):
    parts = {"aa": ["the", "ing", "was", "tion"], "bb": ["sch", "ung", "über", "ich"]}
    draw = random.Random(1)
    rows = [(k, " ".join("".join(draw.choices(parts[lang], k=2)) for _ in range(12)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "42 !", "bb"), (902, "the", None)], SCHEMA + ", lang string")
    found = {r.doc_id: r for r in identify_language(table, train_context_trees(table.where("doc_id < 40 OR doc_id >= 900"))).collect()}
    assert all(found[k].lang_pred == lang and 0.5 < found[k].score <= 1 for k, _, lang in rows)
    assert [found[k].lang_pred for k in (900, 901, 902)] == ["und", "und", "aa"]
    nothing = identify_language(table, train_context_trees(table.limit(0))).select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in nothing] == [("und", 0.0)]


def test_scores_use_exact_counts(spark, docs):
    from math import log10

    training = docs[::2]
    counts = collections.Counter(t for _, text in training for t in [*words((text or "").lower()), None])
    total = sum(counts.values()) + len(counts) + 1
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(training, SCHEMA)).collect()}
    for key, text in docs:
        tokens = [*words((text or "").lower()), None]
        assert (found[key].n_tokens, found[key].n_known) == (len(tokens), sum(t in counts for t in tokens))
        assert found[key].base_score == pytest.approx(sum(log10((counts[t] + 1) / total) for t in tokens))
        assert found[key].score < 0
    untrained = score_texts(spark.createDataFrame(docs[:3], SCHEMA), empty(spark)).collect()
    assert {(r.n_known, r.train_tokens, r.base_score) for r in untrained} == {(0, 0, 0.0)}


def test_text_statistics_equal_plain_python(spark, docs):
    rows = [*docs, (950, "a b c a b c\nx\nx\n \na & b"), (951, "a b c d\n" * 30)]
    found = spark.createDataFrame(rows, SCHEMA).select("doc_id", text_statistics(F.col("text")).alias("s")).collect()
    for (key, text), row in zip(sorted(rows), sorted(found)):
        w, text = words(text), text or ""
        windows = [tuple(w[k : k + 3]) for k in range(len(w) - 2)]
        times = collections.Counter(windows)
        repeated = len({k + j for k, x in enumerate(windows) if times[x] > 1 for j in range(3)})
        lines = [line for line in text.split("\n") if words(line)]
        expected = (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated)
        assert tuple(row.s)[:5] == expected


def test_rules_drop_what_labels_call_poor(spark):
    draw = random.Random(3)
    text = lambda mark: " ".join(f"{draw.choice('abcdef')}{draw.randrange(999)}{mark}" for _ in range(60))
    rows = [(k, text("$" if k % 4 == 0 else ""), "x") for k in range(200)]
    docs = spark.createDataFrame([*rows, *((k, t, "x") for k, t in ODD)], SCHEMA + ", values string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(0, 150)] + [(None, 1), (7, None)], "doc_id long, quality int")
    kept = keep_good_texts(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k in range(200) if k % 4}
    assert keep_good_texts(docs, labels.limit(0)).count() == 200
    assert docs.select(base_failed(F.lit(49), F.lit(0)).alias("x")).first().x


def test_every_kind_of_poor_row_gets_a_rule(spark):
    kinds = [f"f{k}" for k in range(10)]
    flags = F.struct(*((F.col("id") % 20 == k).cast("double").alias(f) for k, f in enumerate(kinds)))
    rows = spark.range(400).select((F.col("id") % 20 < 10).alias("poor"), (F.col("id") % 3 == 0).alias("aside"), flags.alias("values")).cache()
    rules = learn_decision_list(rows, kinds)
    assert {rule[0].feature for rule in rules.rules} == set(kinds)
    assert rows.where(rules.poor(F.col("values")) != F.col("poor")).count() == 0


def test_secrets_are_found_once_per_content_and_masked(spark, tmp_out):
    # Invented credentials.
    rows = [(1, 'x password = "abcdefghijkl" y'), (2, 'x password = "abcdefghijkl" y'), (3, "AKIA" + "B" * 14), (4, "token: short"), (5, None), (6, "0123456789abcdef é")]
    docs = spark.createDataFrame(rows, SCHEMA)
    ledger = tmp_out + "/ledger"
    spans = {r.doc_id: [(f.kind, f.start, f.end) for f in r.found] for r in scan_versions(docs, ledger, ["doc_id"]).collect()}
    assert spans == {1: [("assign", 2, 26)], 2: [("assign", 2, 26)], 3: [("access", 0, 18)], 4: [], 5: [], 6: [("hex", 0, 16)]}
    assert spark.read.parquet(ledger).count() == 5
    again = docs.union(spark.createDataFrame([(7, "new text")], SCHEMA))
    assert scan_versions(again, ledger, ["doc_id"]).count() == 7 and spark.read.parquet(ledger).count() == 6
    newer = (*RULES[:2], RULES[2]._replace(pattern="[0-9a-f]{12,}"))
    scan_versions(docs, ledger, ["doc_id"], rules=newer)
    assert spark.read.parquet(ledger).where(F.size("done") == 1).count() == 5
    masked = {r.doc_id: r.text for r in mask_secrets(docs).collect()}
    assert masked[1] == 'x [SECRET]" y' and masked[4] == "token: short" and masked[5] is None and masked[6] == "[SECRET] é"


def test_each_content_is_searched_once_and_masked_in_every_row(spark, tmp_out):
    """Invented credentials, some of them in two rows or met by an earlier scan."""
    secret = lambda k: f"{k} token = abcdefghijkl{k:04}"
    docs = spark.createDataFrame([(k, secret(k % 40)) for k in range(50)] + [(None, secret(1)), (3, secret(90))], SCHEMA)
    ledger = tmp_out + "/ledger"
    scan_versions(docs.where("doc_id < 5"), ledger, ["doc_id"])
    found = scan_versions(docs, ledger, ["doc_id"])
    assert found.count() == 52 and found.where(F.size("found") != 1).count() == 0
    searched = spark.read.parquet(ledger)
    assert searched.count() == searched.select("blob").distinct().count() == 41
    assert mask_secrets(docs).where("text not like '%= %' and text like '%[SECRET]'").count() == 52


def test_digest_of_masked_texts_is_stable(spark):
    docs = spark.createDataFrame([(1, "secret=" + "a" * 20)], SCHEMA)
    assert hashlib.sha256(mask_secrets(docs).first().text.encode()).hexdigest() == hashlib.sha256(b"[SECRET]").hexdigest()


def test_stages_judge_rows_by_their_text_and_keep_clashing_columns(spark):
    """Made-up rows: repeated and missing ids, and columns named like those that the operators add."""
    item = " ".join(f"question{k}" for k in range(30))
    docs = spark.createDataFrame(
        [(1, "so " + item, 1, 2, 3), (1, "clean text", 1, 2, 3), (None, item, 1, 2, 3), (None, "password = abcdefghijklmnop1", 1, 2, 3)], SCHEMA + ", _id int, _values int, _row int"
    )
    clean = without_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(r.text for r in clean.collect()) == ["clean text", "password = abcdefghijklmnop1"]
    masked = mask_secrets(clean)
    assert masked.columns == docs.columns and sorted("[SECRET]" in r.text for r in masked.collect()) == [False, True]
    good = spark.createDataFrame([(k, " ".join(f"w{j}" for j in range(k, k + 80)), 1, 2, 3) for k in range(9)], docs.schema)
    kept = keep_good_texts(good, spark.createDataFrame([(k, 1) for k in range(9)], "doc_id long, quality int"))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, good.collect()))
