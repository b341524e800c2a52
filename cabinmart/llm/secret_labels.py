"""Bootstrap labelled findings for a corpus that has not been manually reviewed.

Base-rule matches are labelled as secrets. To broaden the training data, random strings in well-known credential
formats and hard negatives are injected into text from the corpus. None of the generated values is a real credential.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabinmart.llm.batches import RaggedArray
from cabinmart.llm.corpus import map_batches
from cabinmart.llm.secret_candidates import BASE_RULES, find_candidates
from cabinmart.runtime import materialize

_FINDINGS_SCHEMA = pa.schema(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "is_secret": pa.bool_(),
    }
)

# Template syntax: <a8> expands to 8 random characters from alphabet a, and <a8-20> to between 8 and 20.
# <w>, <W> and <U> expand to a lowercase, capitalised or uppercase word from the corpus.
_ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "s": string.ascii_letters + string.digits + "-_",
    "p": string.ascii_letters + string.digits + "!#$%&*^~",
    "l": string.ascii_lowercase + string.digits,
    "u": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "d": string.digits,
}
_TOKEN_TEMPLATES = (
    "ghp_<a36>",
    "glpat-<s20>",
    "xoxb-<d12>-<d12>-<a24>",
    "sk_live_<a24>",
    "sk-<a32-48>",
    "AIza<s35>",
    "ASIA<u16>",
    "eyJ<s17-33>.eyJ<s20-60>.<s43>",
    "<b40>",
    "<a20-64>",
    "<H32-64>",
)
_PASSWORD_TEMPLATES = ("<p8-20>", "<a8-20>", "<l10-32>", "<W><d2-4>!", "<h16-40>")
_PLACEHOLDER_TEMPLATES = (
    "${<U>_<U>}",
    "{{<w>_<w>}}",
    "YOUR_<U>_HERE",
    "xxxxxxxxxxxx",
    "********",
    "[SECRET]",
    "<w><w>",
    "<W><w>.",
)
_NON_SECRET_TEMPLATES = (
    "<h8>-<h4>-4<h3>-<h4>-<h12>",
    "<w><W><W><W>",
    "<W><W><W><d1-4>",
    "<w>_<w>_<w>_v<d1>",
    "<w>-<w>-<w>-20<d2>",
    "<U>_<U>_<d1-4>",
    "<w><w><w><d1-4>",
    "/<w>/<w>/<d1-4>/<w>",
    "https://<w>.example/<w>/<d4-8>/<w>-<w>",
    "20<d2>-0<d1>-1<d1>T1<d5>Z",
    "<U>-20<d2>-<d6-10>",
)
# Templates for the text surrounding a value. The tilde marks where the value is inserted.
_CREDENTIAL_CONTEXTS = (
    'key = "~"',
    "auth: ~",
    "PWD=~",
    "passphrase: '~'",
    '"credential": "~"',
    "password = ~",
    "SECRET_KEY=~",
)
_GENERIC_CONTEXTS = ("~", "~", '"~"', "(~)", "<w>: ~", "<w> = ~")
_EXAMPLE_SPECS = (
    (
        True,
        _TOKEN_TEMPLATES,
        (*_CREDENTIAL_CONTEXTS, *_GENERIC_CONTEXTS, "Authorization: Bearer ~"),
    ),
    (
        True,
        _PASSWORD_TEMPLATES,
        (*_CREDENTIAL_CONTEXTS, "postgres://<w>:~@<w>.example/<w>"),
    ),
    (False, _PLACEHOLDER_TEMPLATES, _CREDENTIAL_CONTEXTS),
    (False, _NON_SECRET_TEMPLATES, _GENERIC_CONTEXTS),
    (False, _NON_SECRET_TEMPLATES, _GENERIC_CONTEXTS),
)
# Vocabulary for generated identifiers, also used as fallback context when the corpus has no text.
_COMMON_WORDS = """account add application build cache client config create data default error event file get handler
    index item list load manager message name number order page read report request response result server service
    session set state string test time type update user value view write""".split()


def bootstrap_findings(
    docs: DataFrame, sample_size: int = 1000, examples: int = 8000
) -> DataFrame:
    """Build `before`, `value`, `after` and `is_secret` rows from base-rule matches and about `examples` synthetic lines.

    Context comes from a hash-based sample of about `sample_size` documents, capped at twice that number.
    A corpus with no text falls back to a list of common words.
    """
    fraction = min(1.0, sample_size / max(1, docs.count()))
    sampled_docs = docs.select("text").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 52)) < fraction * (1 << 52)
    )
    fallback_doc = docs.sparkSession.range(1, numPartitions=1).select(
        F.lit(" ".join(_COMMON_WORDS)).alias("text")
    )
    context_docs = materialize(
        sampled_docs.distinct().limit(2 * sample_size).unionByName(fallback_doc)
    )
    examples_per_doc = -(-examples // context_docs.count())

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = RaggedArray.of_texts(batch["text"]).decoded()
            findings = [
                finding
                for text in texts
                for finding in _generate_findings(text, examples_per_doc)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(findings, pa.struct(_FINDINGS_SCHEMA))
            )

    return map_batches(
        context_docs,
        label_batches,
        "before string, value string, after string, is_secret boolean",
    )


def _generate_findings(
    text: str, num_synthetic: int
) -> Iterator[tuple[str, str, str, bool]]:
    for candidate in find_candidates(text):
        if candidate.kind in BASE_RULES:
            yield *candidate.in_context(text), True
    rng = random.Random(text)
    doc_words = re.findall(r"[A-Za-z]{2,10}", text) or _COMMON_WORDS
    for _ in range(num_synthetic):
        is_secret, value_templates, context_templates = rng.choice(_EXAMPLE_SPECS)
        words = rng.choice([doc_words, _COMMON_WORDS])
        prefix, suffix = _fill_template(
            rng.choice(context_templates), rng, words
        ).split("~")
        offset = rng.randint(0, len(text))
        separator = rng.choice(" \n")
        before = text[max(0, offset - 30) : offset] + separator + prefix
        value = _fill_template(rng.choice(value_templates), rng, words)
        line = (
            before
            + value
            + suffix
            + separator
            + text[offset : offset + rng.choice([0, 10, 10])]
        )
        for candidate in find_candidates(line):
            if candidate.value_start < len(before + value) and candidate.end > len(
                before
            ):
                yield *candidate.in_context(line), is_secret


def _fill_template(template: str, rng: random.Random, words: Sequence[str]) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if not match[2]:
            return {"w": str.lower, "W": str.capitalize, "U": str.upper}[match[1]](
                rng.choice(words)
            )
        return "".join(
            rng.choices(
                _ALPHABETS[match[1]],
                k=rng.randint(int(match[2]), int(match[3] or match[2])),
            )
        )

    return re.sub(r"<(\w)(\d*)-?(\d*)>", expand_placeholder, template)
