"""Small corpora made up for the tests."""

from __future__ import annotations

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, target string, doc string"


def corpus(spark, rows=None, seed=3):
    """Documents with copies, near copies, shared lines and passages, and odd rows.

    The columns ``size``, ``target`` and ``doc`` clash with names that operators use.
    """
    rows = texts(seed) if rows is None else rows
    full = [(i, t, "en", f"src{i % 4}" if i is not None and i % 7 else None, len(t or ""), 1, "x", "y") for i, t in rows]
    return spark.createDataFrame(full, COLUMNS)


def texts(seed=3):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeghiklmnorstuvéß") for _ in range(rng.randrange(2, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n)).capitalize() + "."

    passage, line = prose(60), prose(8)
    out = [(i, "\n".join(prose(rng.randrange(5, 30)) for _ in range(rng.randrange(1, 6)))) for i in range(1, 60)]
    out += [(100 + i, f"{prose(20)}\n{line}\n{prose(9)} {passage} {prose(7)}") for i in range(6)]
    out += [(200 + i, out[10][1]) for i in range(5)]
    out += [(300 + i, out[20][1].replace(" ", "  ", 1) + f" x{i}") for i in range(3)]
    out += [
        (400, None), (401, ""), (402, ""), (403, " \n\t\n"), (404, "A"), (405, "İK ß\x00 😀 end"),
        (406, "same words again " * 3000), (407, "a" * 20000), (408, f"  {line.upper()} \r\n{line}"),
        (409, "Released under the MIT License, or CC-BY; see Apache License."),
    ]
    return out
