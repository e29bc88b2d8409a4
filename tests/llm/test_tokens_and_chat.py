"""Token counts and piece ids against the tokenizer libraries, and chat formatting by exact round trips."""

import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.chat import best_branches, format_branches, format_conversations, parse_turns, text_under_mask
from tessera.llm.pieces import PieceEncoder, encode_texts, load_pieces
from tessera.llm.tokencount import ChunkEncoder, count_long, count_tokens


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, special names and characters outside the vocabularies."""
    draw = random.Random(3)
    parts = ["the ", "word", "  ", "\n", "\t", "é", "12 ", "'s", "<|endoftext|>", " ", "𝄞", "zz", "\x1c", "!", "aaaa"]
    return ["", " ", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 150))) for _ in range(300))]


def test_token_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, encoder = Tokenizer.from_file(path), ChunkEncoder(path)
    expected = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert encoder.counts(texts) == expected
    assert [count_long(t, encoder, 20, 8) for t in texts] == expected
    long = "no spaces" * 20_000 + " and some"
    rows = spark.createDataFrame([(1, long), (2, None)], "doc_id long, text string")
    assert {tuple(r) for r in count_tokens(rows, path).collect()} == {(1, len(long), len(library.encode(long, add_special_tokens=False).ids)), (2, 0, 0)}


def test_piece_ids_equal_the_library_and_decode(spark, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encoder = SentencePieceProcessor(model_file=path), PieceEncoder(load_pieces(path))
    found = encoder.encode([*texts, "a ▁b▁"])
    assert [ids.tolist() for ids in found] == library.encode([*texts, "a ▁b▁"])
    assert [encoder.decode(ids) for ids in found[:-1]] == texts
    rows = spark.createDataFrame([(1, "hello world"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_pieces, r.restored) for r in encode_texts(rows, path, ["doc_id"]).collect()} == {(1, len(library.encode("hello world")), True), (2, 0, True)}


def test_long_words_equal_the_library():
    """Made-up words without spaces: random letters, unknown characters, runs of one letter, repeats of odd length, and a very long one."""
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, encoder, draw = SentencePieceProcessor(model_file=path), PieceEncoder(load_pieces(path)), random.Random(6)
    letters = lambda n, some="etaoinshrdlu": "".join(draw.choice(some) for _ in range(n))
    words = [letters(n) for n in (511, 512, 513, 900, 5000)] + [letters(3000, "eté𝄞ж="), "a" * 4001, "=" * 1500, "xyzzy" * 700, " " * 3000 + "end", letters(300_000)]
    for word, ids in zip(words, encoder.encode(words)):
        assert ids.tolist() == library.encode(word), word[:20]


def test_best_branch_and_its_text_come_back(spark):
    # Made-up replies; some say the template's own marks.
    rows = [
        ("t", 1, None, 0.0, "user", "</s>[INST] a [/INST]"),
        ("t", 2, 1, 1.0, "assistant", r"<s\>b</s>"),
        ("t", 3, 1, 5.0, "assistant", "[/INST"),
        ("t", 4, 3, None, "a b\n", None),
        ("t", 5, 3, 2.0, "assistant", "end\\"),
        ("u", 1, 2, 0.0, "user", "in a circle"),
        ("u", 2, 1, 0.0, "user", "in a circle"),
        ("v", 1, 9, 0.0, "assistant", "its parent is missing"),
    ]
    messages = spark.createDataFrame(rows, "tree string, message int, parent int, score double, role string, text string")
    path = best_branches(messages).orderBy("tree", "depth").select("tree", "depth", "message").collect()
    assert [tuple(r) for r in path] == [("t", 0, 1), ("t", 1, 3), ("t", 2, 5), ("v", 0, 1)]
    every = format_branches(messages, None)
    back = {(r.tree, r.branch): (r.turns, r.said) for r in every.select("tree", "branch", parse_turns(F.col("formatted")).alias("turns"), text_under_mask(F.col("formatted"), F.col("loss_mask")).alias("said")).collect()}
    assert [t.text for t in back["t", 1][0]] == ["</s>[INST] a [/INST]", "[/INST", "end\\"] and back["t", 1][1] == "[/INSTend\\"
    assert [tuple(t) for t in back["t", 2][0]][2] == ("a b\n", "")
    assert back["t", 3][1] == r"<s\>b</s>" and len(back) == 4


def test_conversations_with_gaps_ties_and_nulls(spark):
    # Made-up turns.
    rows = [(1, 2, "assistant", "b"), (1, 0, "user", "a"), (1, 2, "assistant", "a"), (2, None, None, None)]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].n_turns, found[2].loss_chars) == (3, 2, 1, 0)
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_turns_without_a_conversation_id_are_kept(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "a"), (1, 0, "user", "b"), (None, 2, "user", "c"), (None, 1, "assistant", "de")]
    found = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in found.items()} == {None: (3, 2), 1: (1, 0)}
    assert found[None].formatted == "[INST]user\na[/INST]<s>de</s>[INST]user\nc[/INST]"


def test_branches_of_long_chains_and_bushy_trees(spark):
    """Chains of many lengths and random trees: every message of the best branch, found by walking up."""
    rng = random.Random(7)
    parents = {("chain", n): {m: m - 1 if m else None for m in range(n)} for n in (1, 2, 3, 4, 5, 8, 9, 33)}
    parents.update({("bush", n): {m: rng.randrange(m) if m else None for m in range(n)} for n in (6, 17, 40)})
    score = {(t, m): rng.randrange(-3, 9) for t, up in parents.items() for m in up}
    rows = [(f"{t[0]}{t[1]}", m, p, float(score[t, m])) for t, up in parents.items() for m, p in up.items()]
    want = {}
    for t, up in parents.items():
        ways = []
        for end in set(up) - set(up.values()):
            way = [end]
            while up[way[-1]] is not None:
                way.append(up[way[-1]])
            ways.append((-sum(score[t, m] for m in way), end, way[::-1]))
        want[f"{t[0]}{t[1]}"] = min(ways)[2]
    messages = spark.createDataFrame(rows, "tree string, message int, parent int, score double")
    got = {}
    for r in best_branches(messages).orderBy("tree", "depth").collect():
        got.setdefault(r.tree, []).append(r.message)
        assert r.depth == len(got[r.tree]) - 1
    assert got == want
