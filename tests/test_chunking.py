"""The chunker against the standard greedy wrap, on worked cases and random text."""

from __future__ import annotations

import textwrap

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callscope.functions.chunking import chunk_column

CASES = [
    ("", 10, []),
    ("   \t\n ", 10, []),
    ("aaa bbb ccc", 7, ["aaa bbb", "ccc"]),
    ("aaa bbb ccc", 6, ["aaa", "bbb", "ccc"]),
    ("a\nb\n\nc", 10, ["a b  c"]),
    ("a\tb", 20, ["a       b"]),
    ("  aa bb", 5, ["  aa", "bb"]),
    ("pay out-pocket fee", 9, ["pay out-", "pocket", "fee"]),
    ("ab cdefghijklmn", 5, ["ab cd", "efghi", "jklmn"]),
    ("😀😀😀 😀😀", 3, ["😀😀😀", "😀😀"]),
    ("x" * 501, 500, ["x" * 500, "x"]),
    (None, 10, []),
]


def _chunk(spark, texts, width):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", chunk_column("t", width).alias("c")).orderBy("i").collect()
    return [list(r["c"]) for r in rows]


def test_worked_cases(spark):
    for text, width, expected in CASES:
        assert _chunk(spark, [text], width) == [expected], (text, width)


def test_zero_width_is_rejected():
    with pytest.raises(ValueError):
        chunk_column("t", 0)


# Made-up text for the test: letters, hyphens, tabs, newlines, accents and emoji.
alphabet = st.sampled_from(list("ab cd-\t\n éü😀xyz  ") + ["the", " of ", "-"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.lists(alphabet, max_size=80).map("".join), min_size=1, max_size=20),
       width=st.integers(min_value=1, max_value=30))
def test_matches_textwrap_and_keeps_all_text(spark, texts, width):
    got = _chunk(spark, texts, width)
    for text, chunks in zip(texts, got):
        assert chunks == textwrap.wrap(text, width)
        assert all(len(c) <= width for c in chunks)
        assert "".join(chunks).replace(" ", "") == "".join(text.split())


# Made-up text for the test without hyphens or tabs, with long words and
# runs of spaces and newlines.
simple_alphabet = st.sampled_from(list("ab cd\n\r éü😀xyz  ") + ["the", " of ", "wordy" * 3, "\x0b", "\x0c"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.lists(simple_alphabet, max_size=60).map("".join), min_size=1, max_size=20),
       width=st.integers(min_value=1, max_value=25))
def test_native_path_agrees_with_full_wrap(spark, texts, width):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", chunk_column("t", width).alias("fast"), chunk_column("t", width, native=False).alias("full")).collect()
    for r in rows:
        assert list(r["fast"]) == list(r["full"]) == textwrap.wrap(texts[r["i"]], width)


def test_unicode_white_space_is_the_same_on_both_paths(spark):
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = [t for s in spaces for t in (s, f"a{s}", f"{s}b c", f"abc {s} defg hij")]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chunk_column("t", 4).alias("c"))
    assert {r.t: r.c for r in df.collect()} == {t: textwrap.wrap(t, 4) for t in texts}
