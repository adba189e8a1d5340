"""Conversations read back from their training windows. All turns are made up for the tests."""

import hashlib
import os
import re

from tokenizers import Tokenizer

from metercraft.llm import chat

TURNS = "conv_id long, turn long, role string, text string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_digests(rows):
    by_conversation = {}
    for conv_id, turn, role, text in rows:
        by_conversation.setdefault(conv_id, []).append((turn, role or "", text or ""))
    out = {}
    for conv_id, turns in by_conversation.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        out[conv_id] = (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), sha(learned))
    return out


ROWS = [
    (1, 0, "system", "be < kind <|turn|> \\[\\INST]"),
    *[(1, i, ["user", "assistant"][i % 2], f"[INST]{i}<\\|</s>é" + "x" * (i * 37 % 900)) for i in range(1, 80)],
    (2, 0, None, None),
    (3, 0, "assistant", "<|says|>"),
    (4, 0, "user", "y" * 20_000),
    (4, 1, "assistant", "z" * 20_000),
    (4, 2, "user", "q"),
    (5, 1, "assistant", "same"),
    (5, 1, "assistant", "same"),
]


def test_round_trip(spark):
    got = chat.conversation_digests(spark.createDataFrame(ROWS, TURNS)).collect()
    assert {row.conv_id: tuple(row)[1:5] for row in got} == plain_digests(ROWS)


def test_windows_keep_the_budget_and_the_system_turn(spark):
    windows = chat.training_windows(spark.createDataFrame(ROWS, TURNS).where("conv_id = 1"), 800, 100).collect()
    assert len(windows) > 5
    assert all(len(row.text) <= 800 * chat.CHARACTERS_A_TOKEN + 400 for row in windows)
    assert all(row.text.startswith("<|turn|>system<|says|>be < kind") for row in windows)
    assert sum(row.text.count("<|turn|>") - row.n_repeated for row in windows) == 80


def test_windows_of_any_script_fit_in_real_tokens(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    said = ["Could you please explain how the engine works today? ", "Не могли бы вы объяснить, как работает двигатель? ", "请问您能解释一下发动机是如何工作的吗？"]
    rows = [(i, turn, ["user", "assistant"][turn % 2], text * (1 + turn % 5)) for i, text in enumerate(said) for turn in range(120)]
    windows = chat.training_windows(spark.createDataFrame(rows, TURNS)).collect()
    assert {row.conv_id for row in windows} == {0, 1, 2}
    for row in windows:
        parts = re.split(r"<\|\w+\|>", row.text)
        assert len(parts) + sum(len(tokenizer.encode(part, add_special_tokens=False).ids) for part in parts) <= chat.WINDOW_TOKENS


def test_no_conversation(spark):
    assert chat.conversation_digests(spark.createDataFrame([], TURNS)).count() == 0
