from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgercast.functions.csv_text import split_fields
from ledgercast.sources.tables import small_table


def split_in_python(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += character if state == "quoted" else ""
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += character if state == "closed" else ""
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def split_in_spark(spark, lines: list[str]) -> dict[str, list[str] | None]:
    df = small_table(spark, [[line] for line in lines], "line string")
    return dict(df.select("line", split_fields(F.col("line"))).collect())


def test_split_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a,"\n', repeat=length)
    ]
    assert split_in_spark(spark, lines) == {
        line: split_in_python(line) for line in lines
    }


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(st.text(), min_size=1, max_size=8), min_size=1, max_size=30))
def test_quoted_fields_round_trip(spark, records):
    lines = {
        ",".join('"' + field.replace('"', '""') + '"' for field in fields): fields
        for fields in records
    }
    assert split_in_spark(spark, list(lines)) == lines
