"""Small corpora with odd rows, and plain-Python versions of word splitting."""

import random
import re
import string

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, start int, words string"
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return _WORD.findall((text or "").translate(_LOWER))


def sentence(rng, n):
    # Made-up words: two syllables each.
    parts = ["ba", "ko", "lu", "mi", "Ré", "to", "sa", "ne"]
    return " ".join(rng.choice(parts) + rng.choice(parts) for _ in range(n))


def texts(seed=3):
    """Unrelated texts, copies, near copies, shared lines, and null, empty, short and long ones."""
    rng = random.Random(seed)
    base = [sentence(rng, 60) + "\n" + sentence(rng, 30) for _ in range(12)]
    edited = [t.replace(" ", " extra ", 1) for t in base[:4]]
    shared = sentence(rng, 25)
    return [*base, base[0], base[0], base[1].upper(), *edited,
            *(f"{sentence(rng, 40)}\n{shared}\n{sentence(rng, 12)}" for _ in range(4)),
            f"{shared} more\n{shared}", None, "", "   \n ", "one", "one", sentence(rng, 9000)]


def frame(spark, rows):
    """A documents table with two columns whose names operators use themselves; ids may repeat."""
    return spark.createDataFrame([(i, t, None if i == 2 else "en", "s", None, 7, "x") for i, t in rows], SCHEMA)


def documents(spark, seed=3):
    return frame(spark, list(enumerate(texts(seed))))
