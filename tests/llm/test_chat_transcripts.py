"""Speakers of made-up transcripts, learned from some and recovered in others."""

from __future__ import annotations

import random

from corpus_rows import words

from callsift.llm.chat_transcripts import SpeakerModel, _speakers, fit, parse_transcripts, render, see

MARKS = [("System: ", "User: ", "Assistant: "), ("### Context: ", "Q: ", "A: "), ("[System] ", "**Kim**: ", "**Robin Vale**: ")]


def _transcript(seed):
    """An invented chat as text, and the role of each of its lines."""
    rng = random.Random(seed)
    marks, lines, roles = MARKS[seed % 3], [], []
    for turn in range(rng.randint(2, 7)):
        role = ("user", "assistant")[turn % 2]
        said = [" ".join(words(rng.random(), rng.randint(3, 12) * (1 + 3 * (turn % 2)))) for _ in range(1 + turn % 2)]
        mark = "" if rng.random() < 0.15 else marks[1 + turn % 2]
        lines += [mark + said[0] + "?" * (role == "user"), *said[1:], ""]
        roles += [role, *[role + "+"] * (len(said) - 1), None]
    return "\n".join(lines), roles


def test_held_out_speakers_are_recovered(spark):
    known = spark.createDataFrame([_transcript(i) for i in range(300)], "text string, roles array<string>")
    model = SpeakerModel(fit(known))
    right = total = 0
    for i in range(300, 400):
        text, roles = _transcript(i)
        numbers, features, _ = see(text.split("\n"))
        states = model.states(features)
        total += len(states)
        right += sum(model.names[s] == roles[n] for s, n in zip(states, numbers))
    assert right >= 0.95 * total
    rows = [(1, "User: hi there?\n\nAssistant: hello\nmore of it", 0), (None, None, 0), (2, "", 0), (2, "User: hi there?", 0)]
    chats = parse_transcripts(spark.createDataFrame(rows, "id long, text string, turns int"), model).select("id", render().alias("chat"))
    assert sorted((r["id"] or 0, r["chat"]) for r in chats.collect()) == [
        (0, ""), (1, "<|user|>\nhi there?<|end|>\n<|assistant|>\nhello\nmore of it<|end|>\n"), (2, ""), (2, "<|user|>\nhi there?<|end|>\n")]
    assert chats.limit(0).count() == 0 and SpeakerModel({}).turns("anything") == [("system", "anything")]


def test_only_speaker_markers_are_removed():
    # Made-up counts: turns begin with a marker, other lines go on.
    counts = {("start", "user"): 50, ("user", "user+"): 50, ("user+", "user+"): 50, ("user+", "assistant"): 50, ("user", "assistant"): 50,
              ("assistant", "assistant+"): 50, ("assistant+", "assistant+"): 50, ("assistant", "user"): 5, ("assistant+", "user"): 5,
              ("user", "marker user"): 500, ("assistant", "marker assistant"): 500,
              ("user+", "marker none"): 250, ("user+", "marker name 0"): 250, ("assistant+", "marker none"): 250, ("assistant+", "marker name 0"): 250}
    said = ["How?\nNote: keep the receipt\nhttps://example.com\na * b", "Like this:\n\ndef f():\n    return 1\n\n\n    # end"]
    # An invented chat.
    chat = f"User: {said[0]}\n\nAssistant: {said[1]}\n\n"
    assert SpeakerModel(counts).turns(chat) == [("user", said[0]), ("assistant", said[1])]


def test_names_are_speakers_where_no_other_is():
    turns = [("user", "dana"), ("assistant", "robin vale"), ("user", "note"), ("user", "dana"), ("assistant", "")]
    assert _speakers(turns) == {"dana", "robin vale"}
    assert _speakers([("user", "user"), ("user", "note"), ("assistant", "ai")]) == {"user", "ai"}
