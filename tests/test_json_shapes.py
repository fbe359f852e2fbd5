"""Field discovery on documents, sound and deliberately damaged, that are made up for these tests."""

import json
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tierhouse.operators.json_shapes import _parse_field_types, profile_json_fields

JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "decimal",
    str: "string",
    list: "array",
}
DOCUMENTS = [
    '{"id": 57, "ID": 57.0, "n": -0, "e": 1e2, "tiny": 0.00000000000000000000000000000000000000001, "vast": 1e999}',
    '{"items": [{"q": 1}, null, {"q": "2", "tags": [[], [true]]}], "empty": {}, "": {"": 1}, "a.b": "[{\\""}',
    '{"twice": 1, "twice": [2.5]}',
    '{"wide": 123456789012345678901234567890, "edge": 9223372036854775807}',
    *('{"a": ' * depth + "[1]" + "}" * depth for depth in range(1, 9)),
    '{"\\u00e9\\ud800": 1}',
    ' {"padded": 1}\r',
    "{}",
    *[
        "",
        "[1]",
        "7",
        '{"cut": ',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
        '{"a": 1,}',
        "{'a': 1}",
        '{"a": 01}',
        '{"a": NaN}',
    ],
]


def reference_json_fields(text):
    def below(path, value):
        yield path, JSON_TYPE_NAMES.get(type(value), "object")
        for child in value if isinstance(value, tuple | list) else ():
            yield from (
                below(f"{path}[]", child)
                if isinstance(value, list)
                else below(f"{path}.{child[0]}", child[1])
            )

    try:
        root = json.loads(text, object_pairs_hook=tuple, parse_constant=int)
    except ValueError:
        return []
    values = (
        [value for field in root for value in below(*field)]
        if isinstance(root, tuple)
        else []
    )
    return [(path.encode(errors="replace").decode(), kind) for path, kind in values]


def profile_json_documents(spark, documents):
    lines = spark.createDataFrame(
        [(text, "f") for text in documents], "line string, file string"
    )
    return profile_json_fields(lines, "line", "file")


def test_every_value_is_counted_as_a_recursive_walk_counts_it(spark):
    counts = Counter(
        value for text in DOCUMENTS for value in reference_json_fields(text)
    )
    assert_same_rows(
        profile_json_documents(spark, [*DOCUMENTS, None]),
        [(*value, count, "f") for value, count in counts.items()],
    )


@given(
    st.lists(
        st.sampled_from([*"{}[],: ", "}", '"k":', '"k"', "1", "-2.5", "null", "e"]),
        max_size=8,
    )
)
def test_the_walk_without_recursion_accepts_what_the_json_module_does(tokens):
    text = '{"k":' + "".join(tokens)
    assert _parse_field_types(text) == reference_json_fields(text)


def test_a_very_deep_object_is_counted(spark):
    depth = 12_000
    fields = profile_json_documents(spark, ['{"":' * depth + "1" + "}" * depth])
    assert_same_rows(
        fields.groupBy("json_type").agg(F.sum("value_count")),
        [("object", depth - 1), ("integer", 1)],
    )
