"""Turns recovered from made-up transcripts."""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from barwright.llm import transcripts


def test_blocks_give_the_best_path_of_the_whole():
    rng = np.random.default_rng(0)
    moves, seen = np.log(rng.dirichlet(np.ones(6), 7)), np.log(rng.dirichlet(np.ones(16), 6))

    def score(path, symbols):
        return sum(moves[a, b] + seen[b, s] for a, b, s in zip([6, *path], path, symbols))

    for _ in range(20):
        symbols = rng.integers(0, 16, 5).tolist()
        best = max(product(range(6), repeat=5), key=lambda p: score(p, symbols))
        assert transcripts.best_path(symbols, moves, seen, 6, None) == list(best)
        cut = [symbols[:2], symbols[2:4], symbols[4:]]
        ends = transcripts.border_states([transcripts.border_scores(c, moves, seen).ravel().tolist() for c in cut])
        assert sum((transcripts.best_path(c, moves, seen, b, e) for c, b, e in zip(cut, [6, *ends], ends)), []) == list(best)


def test_roles_and_texts_come_back(spark):
    rng = np.random.default_rng(1)
    styles = [("User: ", "Assistant: "), ("Q: ", "A: "), ("[Human]: ", "**AI**: "), ("", "")]
    rows, expected = [], {}
    for chat in range(60):
        for turn in range(450 if chat == 9 else 4):  # one transcript spans several blocks
            text = f"line {rng.integers(99)}" + ("?" if turn % 2 == 0 else ".\nmore of it\nand more.")
            rows.append((chat, turn, styles[chat % 4][turn % 2] + text, ("user", "assistant")[turn % 2]))
            expected[chat, turn + 1] = (rows[-1][3], text)
    schema = "chat_id long, part long, text string, role string"
    # The model is fitted on every other four chats; the rest have the same styles.
    model = transcripts.fit(spark.createDataFrame([r for r in rows if r[0] // 4 % 2], schema))
    out = transcripts.format_chats(spark.createDataFrame(rows, schema).drop("role"), model).collect()
    assert {(r.chat_id, r.turn): (r.role, r.text) for r in out} == expected
    assert out[0].rendered == f"<|{out[0].role}|>\n{out[0].text}<|end|>"

    # Transcripts that are one text need markers.
    whole = [(c, 0, "\n".join(r[2] for r in rows if r[0] == c)) for c in range(60) if c % 4 < 3]
    out = transcripts.format_chats(spark.createDataFrame(whole, "chat_id long, part long, text string"), model).collect()
    assert {(r.chat_id, r.turn): (r.role, r.text) for r in out} == {k: v for k, v in expected.items() if k[0] % 4 < 3}

    odd = spark.createDataFrame([(None, None, None), (1, 0, ""), (1, 0, "")], "chat_id long, part long, text string")
    assert transcripts.format_chats(odd, model).count() >= 2
    assert transcripts.format_chats(odd.limit(0), model).count() == 0


def test_repeated_numbers_and_null_ids_make_no_large_block(spark):
    rows = [(None, k if k % 2 else None, f"User: ask {k}?\nmore {k}") for k in range(900)]  # made up
    rows += [(1, 0, f"User: ask {k}?\nmore {k}") for k in range(700)]
    parts = spark.createDataFrame(rows, "chat_id long, part long, text string")
    sizes = transcripts._placed(parts).groupBy("chat_id", "block").count().collect()
    assert sum(r["count"] for r in sizes) == len(rows)
    assert max(r["count"] for r in sizes) <= transcripts.PARTS_PER_BLOCK
    model = transcripts.fit(parts.withColumn("role", F.lit("user")))
    out = transcripts.format_chats(parts, model).collect()
    assert sorted((r.chat_id or 0, r.text) for r in out) == sorted((c or 0, t[6:]) for c, _, t in rows)
    assert sorted(r.turn for r in out if r.chat_id) == list(range(1, 701))
