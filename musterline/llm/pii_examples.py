"""Generate labelled PII examples for a corpus that has no annotations.

Random PII values in many formats, along with non-PII hard negatives, are injected into text sampled
from the corpus. All values are synthetic; none is taken from a real person.
"""

from __future__ import annotations

import re
import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from musterline.llm.frames import hash_fraction, text_or_empty
from musterline.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KEY_PREFIXES,
    Span,
    iban_remainder,
    passes_luhn,
)
from musterline.sources.scratch import materialize

MAX_CONTEXT_DOCS = 1000
_EXCERPT_CHARS = 200

_ALPHABETS = {
    "d": string.digits,
    "n": "23456789",
    "h": string.digits + "abcdef",
    "l": string.ascii_lowercase,
    "L": string.ascii_uppercase,
    "U": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*?",
}

# Template syntax: <d3> expands to three characters from alphabet d, <l4-9> to four to nine from l.
# Unambiguous templates are PII by format alone; ambiguous ones only after a PII context keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": [
        "<l3-9> [at] <l4-9> [dot] <l2-3>",
        "<l3-9>.<l3-9>(at)<l4-9>.<l2-3>",
        "<l3-9><d0-3>[at]<l4-9>(dot)<l2-3>",
        "<l3-9><d0-3> @ <l4-9>.<l2-3>",
        "<l1-4>é<l2-6>@<l4-9>.<l2-3>",
    ],
    "ip": [
        ":".join(["<h1-4>"] * 8),
        "2<h3>:<h3-4>::<h1-4>",
        "2<h3>:<h3-4>:<h4>::<h4>:<h1-4>",
    ],
    "card": [
        "4<d3>.<d4>.<d4>.<d4>",
        "5<d3> <d4> <d4> <d4>",
        "4<d15>",
        "5<d3>-<d4>-<d4>-<d4>",
    ],
    "phone": [
        "(<n3>) <n3>-<d4>",
        "<n3>-<n3>-<d4>",
        "<n3>.<n3>.<d4>",
        "1-<n3>-<n3>-<d4>",
        "0<n1> <d2> <d2> <d2> <d2>",
        "0<n2-4> <d6-8>",
        "0<n2> <d4> <d4>",
    ],
    "national_id": ["<d3>-<d2>-<d4>"],
    "iban": [
        "DE00<d18>",
        "FR00<d23>",
        "ES00" + " <d4>" * 5,
        "GB00 <L4> <d4> <d4> <d4> <d2>",
    ],
    "secret": [
        prefix + ("<U16>" if prefix.isupper() else "<w20-48>")
        for prefix in KEY_PREFIXES
    ],
}
_AMBIGUOUS_TEMPLATES = {
    "phone": ["<n1><d8-9>", "<n3> <d3> <d3-4>", "<n3>-<d4>"],
    "national_id": ["<d9>", "<d3> <d2> <d4>"],
    "secret": ["<h8-24>", "<h32-64>", "<w8-44>", "<p8-16>", "<l5-10><d1-4>"],
}
_NON_PII_TEMPLATES = [
    "20<d2>-0<n1>-1<d1>",
    "1<d1>.0<n1>.19<d2>",
    "20<d2>-0<n1>-2<d1> 1<d1>:3<d1>:0<d1>",
    "1<d1>:4<d1>:2<d1>",
    "19<d2>-20<d2>",
    "(19<d2>) <n2-3>-<n3>",
    "978-<d1>-<d2-5>-<d3-6>-<d1>",
    "<n1-3> <d3> <d3>",
    "<n1-3>.<d3>.<d3>",
    "<n1-6>.<d2-12>",
    "<n1-2>.<d1>.<d4-5>.<d3-4>",
    "<n1><d6-11>",
    "<n1><d12-18>",
    " ".join(["<n1-4>"] * 7),
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "<h32-64>",
    "<L1><l19-30>",
    "<l20-34>",
    "<L20-28>",
    "<l6-14>",
    "<l5-9>_<l5-9>_<l8-12>",
    "<l5-9>-<l5-9>-<l5-9>-<d2-4>",
    "https://<l5-12>.example/<l3-9>/<d2-6>",
]

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_EXAMPLE_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = 12_000, text_col: str = "text", seed: int = 0
) -> DataFrame:
    """Generate ``num_examples`` texts with ground-truth PII spans; about half contain no PII.

    Context words come from short excerpts of at most ``MAX_CONTEXT_DOCS`` documents. Only plain
    words are used, to keep real, unlabelled PII out of the examples. An empty corpus produces
    examples without context.
    """
    full_text = text_or_empty(text_col)
    start = (
        hash_fraction(full_text, F.lit(seed))
        * F.greatest(F.length(full_text) - _EXCERPT_CHARS, F.lit(0))
    ) + 1
    excerpts = (
        docs.where(hash_fraction(full_text) * docs.count() < MAX_CONTEXT_DOCS)
        .select(
            full_text.substr(start.cast("int"), F.lit(_EXCERPT_CHARS)).alias("excerpt")
        )
        .distinct()
        .orderBy(hash_fraction("excerpt"), "excerpt")
        .limit(MAX_CONTEXT_DOCS)
    )
    contexts = [
        list(filter(_is_plain_word, row.excerpt.split())) for row in excerpts.collect()
    ] or [[]]

    @F.arrow_udf(from_arrow_type(_EXAMPLE_TYPE))
    def generate_examples(row_ids: pa.Array) -> pa.Array:
        rngs = [Random(f"{seed}/{row_id}") for row_id in row_ids.to_pylist()]
        return pa.array(
            [inject_synthetic_value(rng.choice(contexts), rng) for rng in rngs],
            _EXAMPLE_TYPE,
        )

    examples = docs.sparkSession.range(num_examples).select(
        generate_examples("id").alias("one")
    )
    return materialize(examples.select("one.*"))


def inject_synthetic_value(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    """Insert one synthetic value into ``words``; return the text and the value's span if it is PII."""
    draw = rng.random()
    has_keyword = rng.random() < 0.5
    if draw < 0.35:
        kind = rng.choice(list(_UNAMBIGUOUS_TEMPLATES))
        value = _fill_template(rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]), kind, rng)
    elif draw < 0.7:
        kind = rng.choice([*_AMBIGUOUS_TEMPLATES, "secret"])
        value = _fill_template(rng.choice(_AMBIGUOUS_TEMPLATES[kind]), kind, rng)
        kind, has_keyword = (kind, True) if draw < 0.55 else ("harmless", has_keyword)
    else:
        kind = "harmless"
        value = _fill_template(rng.choice(_NON_PII_TEMPLATES), "harmless", rng)

    prefix = ""
    if has_keyword:
        keyword = rng.choice([str.lower, str.title, str.upper])(
            rng.choice(CONTEXT_KEYWORDS[kind].split())
        )
        prefix = keyword + rng.choice([" ", " is ", ": ", "=", " = ", ' = "', '="'])
    elif words and rng.random() < 0.3:
        prefix = rng.choice(words) + rng.choice([": ", "="])
    suffix = '"' if prefix.endswith('"') else ""
    if kind == "card" and not suffix:
        suffix = f" {rng.randrange(1, 1000)}"
    insert_at = rng.randint(0, len(words))
    left_context = " ".join([*words[:insert_at], prefix])
    spans = (
        []
        if kind == "harmless"
        else [Span(kind, len(left_context), len(left_context) + len(value))]
    )
    return " ".join([left_context + value + suffix, *words[insert_at:]]), spans


def _is_plain_word(word: str) -> bool:
    return word.rstrip(".,").isalpha() and not word.startswith(KEY_PREFIXES)


def _fill_template(template: str, kind: str, rng: Random) -> str:
    """Generate a random value from ``template``, with valid check digits for IBANs and cards."""

    def expand_placeholder(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    value = re.sub(r"<(\w)(\d+)(?:-(\d+))?>", expand_placeholder, template)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    if kind == "card":
        candidates = (value[:-1] + digit for digit in string.digits)
        return next(
            candidate
            for candidate in candidates
            if passes_luhn(re.sub(r"\D", "", candidate))
        )
    return value
