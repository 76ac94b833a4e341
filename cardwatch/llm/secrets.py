"""Passwords, access keys and long hexadecimal values in texts."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from cardwatch.llm.automaton import compile_rules, match_start, scan
from cardwatch.llm.word_hashes import text_pieces


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and how long the group (0: the whole match) must be at least."""

    kind: str
    pattern: str
    group: int
    least: int


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))
#: Runs that are too short don't count, but nothing inside an assignment is searched again.
RULES = (
    SecretRule("assign", rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", "AKIA[A-Z0-9]{14}[A-Z0-9]*", 0, 18),
    SecretRule("hex", "[0-9a-f]{16}[0-9a-f]*", 0, 16),
)

_SPAN = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])


def _code_points(data: np.ndarray, places: list[int]) -> dict[int, int]:
    """How many code points lie before each of some places in UTF-8 text, from one pass over it."""
    total, before, found = 0, 0, {}
    for place in sorted(set(places)):
        # bytes that continue a character are no code points of their own
        total += int(np.count_nonzero((data[before:place] & 0xC0) != 0x80))
        before, found[place] = place, total
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """The secrets in every whole text.

    Returns ``id_col`` and ``spans``: ``kind``, ``start`` and ``end`` (code points,
    end exclusive), by start, then in the order of ``rules``. Matches of one rule
    don't overlap. Null and empty texts have no spans. Other columns are ignored.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(compile_rules([r.pattern for r in rules]))

    def rows(batches):
        exact = [re.compile(r.pattern.encode()) for r in rules]
        for batch in batches:
            spans = [[] for _ in range(len(batch))]
            for first, stop, data, offsets in text_pieces(batch.column(1)):
                content, last, matches = data.tobytes(), {}, []
                for text, rule, end in scan(automaton.value, data, offsets):
                    begin = int(offsets[text])
                    start = match_start(automaton.value, rule, content, begin + end, last.get((text, rule), begin))
                    last[text, rule] = begin + end
                    found = exact[rule].fullmatch(content, start, begin + end)
                    if found and len(found[rules[rule].group]) >= rules[rule].least:
                        matches.append((text, begin, start, rule, begin + end))
                points = _code_points(data, [place for _, *own in matches for place in (own[0], own[1], own[3])])
                for text, begin, start, rule, end in matches:
                    spans[first + text].append((points[start] - points[begin], rule, points[end] - points[begin]))
            values = [[{"kind": rules[r].kind, "start": a, "end": b} for a, r, b in sorted(own)] for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.list_(_ARROW_SPAN))], [id_col, "spans"])

    schema = T.StructType([docs.schema[id_col], T.StructField("spans", T.ArrayType(_SPAN))])
    return docs.select(id_col, text_col).mapInArrow(rows, schema)
