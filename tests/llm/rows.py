"""Small document tables with awkward rows. All texts, addresses and numbers are made up for the tests."""

import random

SCHEMA = ("doc_id long, text string, lang string, source string, size string, component_id long, copies long, line string, value int, "
          "_id string, taken_id int, dropped_id int")


def documents(spark, texts, sources=None):
    """Documents numbered from 0, with extra columns whose names the operators use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, None, s, "x", 7, 7, "y", 1, "z", 1, 1) for i, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


def awkward():
    """Null, empty, blank, repeated, near-equal and very long texts, some in other scripts."""
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "délta", "ÉPSILON", "zeta.", "eta\n", "你好", "theta\t", "1234", "😀"]
    prose = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    base = " ".join(f"w{i}" for i in range(400))
    return [None, "", " \n\t ", "one", "one two", *prose, *prose[:5], prose[0], base, base + " more", base.replace("w200", "other"),
            "x" * 200_000, "lang " * 60_000, "Same line in many texts\nown line 1", "  same LINE in many texts \nown line 2\n"]


def by_id(df, *columns):
    return [tuple(r[c] for c in columns) for r in df.orderBy(df.columns[0]).collect()]
