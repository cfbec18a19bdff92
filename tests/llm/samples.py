"""Small made-up corpora, with the odd rows that real ones hold."""

import random

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sentences(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Words drawn from a made-up vocabulary, a line for each dozen."""
    draw = random.Random(seed)
    words = [f"w{draw.randrange(vocabulary):03d}é" if draw.random() < 0.1 else f"word{draw.randrange(vocabulary)}" for _ in range(n_words)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, blank and very long texts, repeated rows and unknown ids, one of them without text."""
    text = sentences(1, 90)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, "x" * 70_000 + " " + "long " * 40_000),
        (5, text),
        (6, text),
        (7, text.upper()),
        (7, text.upper()),
        (None, text),
        (None, None),
        (8, "éé ÀÀ 　 \x00 | end"),
        (9, text + "\nand a line of its own at the end"),
    ]


def frame(spark, rows):
    """Documents whose other columns bear the names that operators use themselves."""
    rows = [(i, t, "en", "s", 1, "doc", "kept", "of", "new", 0.5) for i, t in rows]
    names = "doc_id long, text string, lang string, source string, n_words int, doc string, kept string, of string, new string, score double"
    return spark.createDataFrame(rows, names)
