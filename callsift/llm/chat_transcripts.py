"""Chat transcripts as plain text, parsed into turns and written in one format.

A hidden Markov model reads a transcript line by line. Its states say who speaks
and whether a turn begins or goes on; what it sees of a line is the speaker
marker in front, the line's length, whether it asks, and whether a blank line
precedes it. Viterbi's algorithm finds the likeliest speakers of the whole
transcript, so lines without a marker get theirs from the lines around them.
Only then are markers removed: those that name a speaker where a turn begins.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

ROLES = ("system", "user", "assistant")
# States 0 to 2 begin a role's turn, states 3 to 5 continue it; 6 stands for the start in the transitions.
STATES = 2 * len(ROLES)
TURNS = "array<struct<role:string,text:string>>"

# Speaker names that tell the role; other names are told apart by who comes first.
MARKERS = {
    "system": "system", "instructions": "system", "context": "system",
    "user": "user", "human": "user", "customer": "user", "caller": "user", "question": "user", "q": "user", "me": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "agent": "assistant", "answer": "assistant",
    "a": "assistant", "representative": "assistant", "model": "assistant",
}
_MARKER = re.compile(r"\s*(?:[\[<*#]{1,3}\s*)?([^\W\d_][\w.'-]{0,20}(?: [^\W\d_][\w.'-]{0,20})?)\s*(?:[\]>*]{1,2}\s*:?|:(?!//))[\]>*]{0,2}\s*")


def see(lines: list[str]) -> tuple[list[int], list[tuple[str, ...]], list[tuple[str, int]]]:
    """Of the lines that hold text: their numbers, their features, and the name in any marker with the marker's end."""
    numbers, features, markers, names = [], [], [], {}
    blank = False
    for number, line in enumerate(lines):
        if not line.strip():
            blank = True
            continue
        marker, text, name = "none", line, ""
        # A closing bracket or star alone makes no marker.
        if (found := _MARKER.match(line)) and (":" in found[0] or found[0].lstrip()[0] in "[<*#"):
            name = found[1].lower()
            marker = MARKERS.get(name) or f"name {min(names.setdefault(name, len(names)), 3)}"
            text = line[found.end():]
        length = min(len(text).bit_length(), 12)
        features.append((f"marker {marker}", f"length {length}", f"asks {text.rstrip().endswith('?')}", f"blank {blank}"))
        numbers.append(number)
        markers.append((name, len(line) - len(text)))
        blank = False
    return numbers, features, markers


def _speakers(begun: list[tuple[str, str]]) -> set[str]:
    """The names that are speakers, of the role and name (or "") at the beginning of each turn.

    A name that tells no role must begin several turns, or be the first of a role
    that no other speaker has: "Note: ..." can also be how somebody starts to talk.
    """
    times = Counter(begun)
    speakers = {(role, name) for role, name in times if name in MARKERS or name and times[role, name] > 1}
    for role, name in times:
        if name and all(role != other for other, _ in speakers):
            speakers.add((role, name))
    return {name for _, name in speakers}


def fit(labelled: DataFrame, text: str = "text", roles: str = "roles") -> dict[tuple[str, str], int]:
    """Count transitions and features over all transcripts whose lines' roles are known.

    ``roles`` is an array with one entry per line of ``text``: a role, with a ``+``
    after it where the line continues a turn. Lines with other entries are skipped.
    The counts come to a few hundred numbers, however many transcripts there are.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for transcript, known in zip(batch["text"], batch["roles"]):
                previous = "start"
                numbers, features, _ = see((transcript or "").split("\n"))
                for number, own in zip(numbers, features):
                    role = known[number] if known is not None and number < len(known) else None
                    if role is not None and role.rstrip("+") in ROLES:
                        seen.update([(previous, role), *((role, feature) for feature in own)])
                        previous = role
            yield pd.DataFrame([(a, b, n) for (a, b), n in seen.items()], columns=["a", "b", "n"])

    counts = labelled.select(F.col(text).alias("text"), F.col(roles).alias("roles")).mapInPandas(count, "a string, b string, n long")
    return {(r["a"], r["b"]): r["n"] for r in counts.groupBy("a", "b").agg(F.sum("n").alias("n")).collect()}


class SpeakerModel:
    """Log probabilities from the counts, each count raised by one half."""

    def __init__(self, counts: dict[tuple[str, str], int]):
        self.names = [*ROLES, *(f"{role}+" for role in ROLES)]
        moves = np.array([[counts.get((a, b), 0) + 0.5 for b in self.names] for a in [*self.names, "start"]])
        # A turn can only be continued by its own speaker, and a transcript starts with a turn.
        for a in range(STATES + 1):
            for role in range(len(ROLES)):
                if a == STATES or a % len(ROLES) != role:
                    moves[a, len(ROLES) + role] = 0
        with np.errstate(divide="ignore"):
            self.moves = np.log(moves / moves.sum(1, keepdims=True))
        self.features: dict[str, np.ndarray] = {}
        kinds = {feature.split()[0] for _, feature in counts if " " in feature}
        total = {kind: np.array([sum(n for (a, b), n in counts.items() if a == name and b.startswith(kind + " ")) + 10.0
                                 for name in self.names]) for kind in kinds}
        self.unseen = {kind: np.log(0.5 / total[kind]) for kind in kinds}
        for feature in {feature for _, feature in counts if " " in feature}:
            own = np.array([counts.get((name, feature), 0) + 0.5 for name in self.names])
            self.features[feature] = np.log(own / total[feature.split()[0]])

    def _score(self, features: tuple[str, ...]) -> np.ndarray:
        flat = np.zeros(STATES)
        return sum((self.features.get(f, self.unseen.get(f.split()[0], flat)) for f in features), flat)

    def states(self, features: list[tuple[str, ...]]) -> list[int]:
        """The likeliest states of a transcript's lines (Viterbi)."""
        if not features:
            return []
        score, back = self.moves[STATES] + self._score(features[0]), []
        for own in features[1:]:
            ways = score[:, None] + self.moves[:STATES]
            back.append(ways.argmax(0))
            score = ways.max(0) + self._score(own)
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]

    def turns(self, transcript: str | None) -> list[tuple[str, str]]:
        """Role and text of each turn, without its speaker marker; blank lines and indentation inside it stay."""
        lines = [line.removesuffix("\r") for line in (transcript or "").split("\n")]
        numbers, features, markers = see(lines)
        begins = [(number, ROLES[state], *marker) for number, state, marker in zip(numbers, self.states(features), markers)
                  if state < len(ROLES)]
        speakers = _speakers([(role, name) for _, role, name, _ in begins])
        turns = []
        for (number, role, name, end), (following, *_) in zip(begins, [*begins[1:], (len(lines),)]):
            first = lines[number][end:] if name in speakers else lines[number]
            turns.append((role, "\n".join([first, *lines[number + 1:following]]).rstrip()))
        return turns


def parse_transcripts(transcripts: DataFrame, model: SpeakerModel, text: str = "text", into: str = "turns") -> DataFrame:
    """Add ``into``: the transcript's turns, an array of role and text; empty for NULL or blank ones. Every row stays."""
    @pandas_udf(TURNS)
    def turns(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"role": r, "text": t} for r, t in model.turns(x)] for x in texts], dtype=object)

    return transcripts.withColumn(into, turns(F.col(text)))


def render(turns: str = "turns") -> Column:
    """Turns in the canonical form: a line with the role, the text, an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n"))), "")
