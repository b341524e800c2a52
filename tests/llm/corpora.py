"""Small test corpora. All text is synthetic."""

import random
import re

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "document",
    "language",
    "score",
    "kept",
    "ranges",
    "cut",
    "start",
    "length",
    "key",
    "a.b c",
)

SYLLABLES = {
    "en": "the an ing er ou th ed st ly ea".split(),
    "de": "sch ung keit ei ü ch pf ver be tz".split(),
    "fr": "eau é oi que ment ai eux è ier ç".split(),
}


def generate_text(seed, num_words, lang="en"):
    """Generate sentences of synthetic words. The output is deterministic for the given arguments."""
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(
        word + "." * (position % 12 == 0 or position == num_words)
        for position, word in enumerate(words, 1)
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    full_rows = [
        (doc_id, text, *(rest or ["en"]), None, text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA).coalesce(2)


def edge_case_rows():
    """Return rows with null and duplicate IDs; null, empty, blank, duplicate, non-ASCII and very long texts; and a null label."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, generate_text(4, 120)),
        (4, generate_text(4, 120)),
        (4, generate_text(40, 90)),
        (None, generate_text(5, 100)),
        (None, generate_text(6, 100), None),
        (-(2**63), "ONE Two"),
        (2**63 - 1, "one two"),
        (
            7,
            "Ünï çödé 𝒳 😀 中文 \x00 J̌ <|endoftext|> <|ENDOFTEXT|> it's </s>\n\nend \n end \n end ",
        ),
        (8, generate_text(8, 40_000)),
        (9, "x" * 3000),
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()
