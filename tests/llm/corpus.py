"""Small corpora. All their texts are made up for the tests."""

import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_words(rng, n_words, prefix="w", vocabulary=5000):
    """Return a list of random words."""
    return [f"{prefix}{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_random_words(rng, words, n_edits):
    """Return a copy of `words` with up to `n_edits` random substitutions."""
    words = list(words)
    for pos in rng.sample(range(len(words)), min(n_edits, len(words))):
        words[pos] = f"edit{rng.randrange(10**6)}"
    return words


def split_words(text):
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark, texts):
    """Create a documents DataFrame from strings or word lists, with IDs starting at 0."""
    joined = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return spark.createDataFrame(list(enumerate(joined)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's own, plus one whose name needs quoting."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in (*names, "odd.name")))
