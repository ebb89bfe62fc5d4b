"""Synthetic annotated sentences for training the PII detector when no annotated corpus is available.

Each sentence contains one generated value, either PII or a lookalike, after a PII, non-PII or neutral prefix.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm.arrays import make_struct
from ledgercast.llm.pii_candidates import CONTEXT_KEYWORDS, NON_PII_KEYWORDS, UNITS

# Value templates: # is a digit, ^ a hexadecimal digit, ? a letter, and a trailing = the Luhn check digit.
# PII in any context.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "????? [at] ?????? [dot] com",
        "??.????(at)?????.org",
        "????## at ????? dot net",
        "????[at]???[dot]??",
    ),
    "ip": (
        "2001:db8:^^^^:^^^:^^^^:^^^^:^^:^^^^",
        "2001:db8::^^^^:^^",
        "fe80::^^^^:^^^^:^^^^",
    ),
    "card": (
        "4### #### #### ###=",
        "5###-####-####-###=",
        "4###.####.####.###=",
        "5##############=",
    ),
    "phone": ("(###) ###-####", "(0##) #### ####"),
}
# PII unless preceded by a non-PII keyword.
LIKELY_TEMPLATES = {"phone": ("###-###-####", "###.###.####", "0# ## ## ## ##")}
# PII only when preceded by a matching context keyword.
AMBIGUOUS_TEMPLATES = {
    "phone": ("0### #######", "### ### ###", "###-####", "0##/########", "### ## ## ##")
}
# Never PII.
NON_PII_TEMPLATES = {
    "email": ("???? at ??? dot ???????",),
    "ip": ("##:##:##", "^^:^^:^^:^^:^^:^^", "##.#.9###.###", "3##.###.##.9##"),
    "card": (
        "##",
        "####",
        "#######",
        "978-#-###-#####",
        "####################",
        "################",
        "#### #### ####",
    ),
    "phone": (
        "20##-0#-1#",
        "1#.0#.19##",
        "19##-20##",
        "##.##",
        "##.######",
        "## ### ###",
        "+#.##",
        "###.###.##.###",
    ),
}
NEUTRAL_CONTEXTS = (
    "",
    "and then",
    "it is",
    "see",
    "that was all.",
    "oder",
    "avec le",
    "y luego",
)


def generate_annotated_sentences(
    spark: SparkSession, n_sentences: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` and ``spans``, which holds the ``kind``, ``start`` and ``end`` of any PII."""

    def random_int(bound: int | Column, *salt: Column | str) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(seed), *map(F.lit, salt)), F.lit(bound)
        ).cast("int")

    def random_choice(options: Column, salt: str) -> Column:
        return options[random_int(F.size(options), salt)]

    def fill_placeholder(char: Column, position: Column) -> Column:
        alphabet = F.when(char == "#", "0123456789").when(
            char == "^", "0123456789abcdef"
        )
        alphabet = alphabet.when(char == "?", "abcdefghijklmnopqrstuvwxyz").otherwise(
            char
        )
        return F.substring(alphabet, random_int(F.length(alphabet), position) + 1, 1)

    # A value is PII if the evidence scores of its template (0 to 3) and its prefix (0 to 2) sum to at least 3.
    templates = [
        make_struct(evidence=F.lit(evidence), kind=F.lit(kind), form=F.lit(template))
        for evidence, by_kind in enumerate(
            [
                NON_PII_TEMPLATES,
                AMBIGUOUS_TEMPLATES,
                LIKELY_TEMPLATES,
                UNAMBIGUOUS_TEMPLATES,
            ]
        )
        for kind, kind_templates in by_kind.items()
        for template in kind_templates
    ]
    pii_keywords = F.create_map(
        *[
            F.lit(item)
            for kind, keywords in CONTEXT_KEYWORDS.items()
            for item in (kind, list(keywords))
        ]
    )[F.col("kind")]
    prefixes = F.array(
        F.lit(list(NON_PII_KEYWORDS)), F.lit(list(NEUTRAL_CONTEXTS)), pii_keywords
    )[random_int(3, "opening")]
    suffixes = [
        "",
        ".",
        ", and",
        " or so",
        " is what they said",
        *[f" {unit}" for unit in UNITS[:2]],
    ]
    expiry = F.when(
        F.col("form").endswith("=") & (random_int(2, "expiry") == 0), " 12/29"
    )
    luhn_candidates = F.array(
        *[F.replace("value", F.lit("="), F.lit(str(digit))) for digit in range(10)]
    )
    luhn_value = F.get(
        F.filter(
            luhn_candidates,
            lambda v: F.call_function("luhn_check", F.translate(v, " .-", "")),
        ),
        0,
    )

    parts = spark.range(n_sentences, numPartitions=2).select(
        "id", F.inline(F.array(random_choice(F.array(*templates), "format")))
    )
    parts = parts.withColumns(
        {
            "opening": F.concat(
                random_choice(prefixes, "cue"),
                random_choice(F.lit([" ", ": ", " no. "]), "joint"),
            ),
            "value": F.array_join(
                F.transform(F.split("form", ""), fill_placeholder), ""
            ),
            "ending": F.coalesce(expiry, random_choice(F.lit(suffixes), "ending")),
        }
    )
    span = make_struct(
        kind=F.col("kind"),
        start=F.length("opening"),
        end=F.length("opening") + F.length("value"),
    )
    return parts.select(
        F.concat("opening", F.coalesce(luhn_value, "value"), "ending").alias("text"),
        F.filter(
            F.array(span), lambda _: F.col("evidence") + random_int(3, "opening") >= 3
        ).alias("spans"),
    )
