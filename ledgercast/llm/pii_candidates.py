"""Regex-based generators of candidate PII spans, and the features used to classify the candidates.

Offsets are zero-based code point indices with exclusive ends. The patterns are possessive and match only from the
start of a run, so they take linear time and cannot overflow the stack on long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.llm.arrays import let, exclusive_scan, make_struct

PII_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 24

# Keywords that precede each kind of PII, keywords that precede non-PII numbers, and units that follow a quantity.
CONTEXT_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "write to", "contact", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "paid with", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "cell",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "isbn",
    "version",
    "serial",
    "ticket",
    "total",
    "pages",
    "score",
    "part",
    "date",
)
UNITS = ("usd", "eur", "km", "kg", "ms", "bytes", "items", "people")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _is_card(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(13, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost, non-overlapping matches of a pattern.

    ``hints`` is a prefilter: a text can match, and is searched, only if it contains one of these substrings, or a
    digit if there are no hints. A ``certain`` match is treated as PII regardless of the classifier's prediction.
    """

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: F.lit(False)
    hints: tuple[str, ...] = ()


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        hints=("@",),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        ("+",),
    ),
    # Email addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at (?=[\w-]++ dot ))[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        hints=("at]", "at)", " dot "),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)",
        hints=(":",),
    ),
    # 16-digit card numbers that the greedy card pattern overmatches, e.g. when an expiry date follows.
    CandidateGenerator("card", r"(?<![0-9])[0-9]{4}(?:[ .-]?[0-9]{4}){3}(?![0-9])"),
    # Phone numbers without a country code.
    CandidateGenerator(
        "phone",
        r"(?:\([0-9]{2,5}\)|(?<![0-9])[0-9]{2,5})(?:[ ./-][0-9]{2,8}){1,4}(?![0-9])",
    ),
)


def generate_candidates(text: Column) -> Column:
    """Return all generators' matches: ``kind``, ``start``, ``end``, ``value``, ``generator`` and ``certain``."""

    def apply_generator(
        generator_id: int, generator: CandidateGenerator, has_digit: Column
    ) -> Column:
        def locate_matches(matches: Column, gaps: Column) -> Column:
            gap_offsets = exclusive_scan(
                F.transform(
                    matches, lambda value, i: F.length(gaps[i]) + F.length(value)
                )
            )
            return F.transform(
                gap_offsets,
                lambda offset, i: make_candidate(
                    matches[i], offset + F.length(gaps[i])
                ),
            )

        def make_candidate(value: Column, start: Column) -> Column:
            metadata = {
                "generator": F.lit(generator_id),
                "certain": generator.certain(value),
            }
            return make_struct(
                kind=F.lit(generator.kind),
                start=start,
                end=start + F.length(value),
                value=value,
                **metadata,
            )

        def to_candidates(matches: Column) -> Column:
            return F.when(
                F.size(matches) > 0,
                let(
                    F.split(text, generator.pattern),
                    lambda gaps: locate_matches(matches, gaps),
                ),
            )

        may_match = (
            reduce(or_, map(text.contains, generator.hints))
            if generator.hints
            else has_digit
        )
        return F.when(
            may_match,
            let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), to_candidates),
        )

    by_generator = let(
        text.rlike("[0-9]"),
        lambda d: F.array(
            *[apply_generator(*g, d) for g in enumerate(CANDIDATE_GENERATORS)]
        ),
    )
    return F.flatten(F.array_compact(by_generator))


def with_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call ``body`` with a function that slices the text between two offsets without scanning from the start."""

    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        # The decoder strips one leading byte order mark, so prepend one to keep the slice intact.
        with_bom = F.concat(
            F.lit(b"\x00\x00\xfe\xff"),
            F.substring(encoded, 4 * start + 1, 4 * (end - start)),
        )
        return F.decode(with_bom, "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: body(lambda start, end: slice_utf32(encoded, start, end)),
    )


def describe(text: Column, candidates: Column) -> Column:
    """Add ``features``, a numeric vector of format and context features, to each candidate."""

    def add_features(
        candidate: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        before = F.lower(
            slice_text(
                F.greatest(candidate.start - CONTEXT_CHARS, F.lit(0)), candidate.start
            )
        )
        after = F.lower(slice_text(candidate.end, candidate.end + CONTEXT_CHARS))
        features = let(
            make_struct(before=before, after=after),
            lambda context: _candidate_features(candidate, context),
        )
        return candidate.withField("features", features)

    return with_slicer(
        text,
        lambda slice_text: F.transform(
            candidates, lambda candidate: add_features(candidate, slice_text)
        ),
    )


def _candidate_features(candidate: Column, context: Column) -> Column:
    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return context.before.rlike(rf"(?U)\b({'|'.join(keywords)})\b")

    value = candidate.value
    format_features = [
        F.array_position(F.lit(list(PII_KINDS)), candidate.kind),
        candidate.generator,
        F.length(value),
        F.length(_extract_digits(value)),
        *[
            F.regexp_count(value, F.lit(f"[{separators}]"))
            for separators in (" ", ".", "-", ":", r"(\[")
        ],
        _is_card(value),
        value.rlike(r"\A0"),
        value.rlike(r"\A\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}\z"),
        value.rlike(r"\A(19|20)[0-9]{2}[ ./-]|[./-](19|20)[0-9]{2}\z"),
        value.rlike(r"\W(com|org|net|edu|gov|de|fr|es|uk|io)\z"),
        value.rlike(r"::|\p{XDigit}{3}:"),
    ]
    context_features = [
        reduce(
            or_,
            [
                (candidate.kind == kind) & is_preceded_by(keywords)
                for kind, keywords in CONTEXT_KEYWORDS.items()
            ],
        ),
        is_preceded_by(NON_PII_KEYWORDS),
        context.before.rlike(r"[\w$€#+.-]\z"),
        context.after.rlike(rf"\A(\w| ?%| ({'|'.join(UNITS)})\b)"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )
