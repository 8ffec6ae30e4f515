"""Tests for decoding untrusted payloads. All corrupted inputs are synthetic."""

from __future__ import annotations

import json
import random

from pyspark.sql.functions import struct

from tallyloom.functions import payloads
from tests.support import evaluate


def test_decode_base64_requires_strict_encoding(spark):
    valid = {"": b"", "QQ==": b"A", "+/8=": b"\xfb\xff", "QUJD": b"ABC"}
    invalid = [None, "QQ", "QQ=", "Q===", "QQ==QQ==", "QUJD\n", "QU D", "-_8=", "éé"]
    assert evaluate(spark, payloads.decode_base64("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_repair_utf8_drops_only_invalid_bytes(spark):
    fragments = b"a ~ 0 1 \x00 \xff \x80 \xbd \xc0 \xc3 \xef\xbf \xed\xa0\x80".split()
    fragments += [
        "é".encode(),
        "🎉".encode(),
        "🎉".encode()[:3],
        "\N{REPLACEMENT CHARACTER}".encode(),
        b"\xf4\x90",
    ]
    rng = random.Random(0)
    samples = [
        b"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)
    ]
    assert evaluate(spark, payloads.repair_utf8("x"), samples, "binary") == [
        sample.decode(errors="ignore") for sample in samples
    ]


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    assert evaluate(
        spark, payloads.decode_utf8("x"), ["é".encode(), b"a\xc3", None], "binary"
    ) == ["é", None, None]


def test_is_json_object_requires_single_well_formed_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": "]}"}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        '"{}"',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{} x",
        "{}{}",
        "{},{}",
        '{"a": {}',
    ]
    invalid += ['{"a": 1, "b": [}', '{"a": "\n"}', '{"a": "\\x"}', "{}] {}"]
    assert evaluate(spark, payloads.is_json_object("x"), valid + invalid) == [
        True
    ] * len(valid) + [False] * len(invalid)


def test_json_validation_matches_stdlib_on_fuzzed_input(spark):
    valid_json = '{"n": 12, "list": [{"m": 1}, {"m": -2}], "other": {"a": [true, null]}, "text": "a\\"é"}'
    rng = random.Random(0)

    def mutate_json() -> str:
        start = rng.randrange(len(valid_json) + 1)
        noise = "".join(rng.choices('{}[]",:\\ 0x\n', k=rng.randrange(3)))
        return valid_json[:start] + noise + valid_json[start + rng.randrange(4) :]

    def is_valid(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    inputs = [mutate_json() for _ in range(4000)]
    parsed = payloads.parse_json_object(
        "x", "n bigint, list array<struct<m: bigint>>, text variant"
    )
    assert evaluate(spark, parsed.isNotNull(), inputs) == list(map(is_valid, inputs))


def test_type_mismatch_nulls_only_affected_field(spark):
    parsed = payloads.parse_json_object(
        "x", "n bigint, inner struct<m: bigint>, text variant"
    )
    fields = struct(
        parsed["n"], parsed["inner"]["m"], payloads.json_string(parsed["text"])
    )
    cases = {
        '{"n": 1, "inner": {"m": 2}, "text": "a\\nb", "more": 0}': (1, 2, "a\nb"),
        '{"n": "1", "inner": [{"m": 2}], "text": ""}': (None, None, ""),
        '{"text": {"text": "a"}, "inner": {"m": 2.5}, "n": 3}': (3, None, None),
        '{"n": 99999999999999999999, "text": 5, "inner": {"m": 2}}': (None, 2, None),
        '{"n": 1, "text": "cut': (None, None, None),
    }
    assert evaluate(spark, fields, cases) == list(cases.values())


def test_rejects_json_wrapper_injection_and_non_finite_numbers(spark):
    suffixes = [
        "},null]} junk",
        "},null] junk",
        '},{}],"x":[1',
        ',"n":NaN}',
        ',"n":+INF}',
        ',"n":-Infinity}',
    ]
    inputs = ['{"text":"soccer"' + suffix for suffix in suffixes] + [
        '1],"elements":[{"text":"soccer"}'
    ]
    assert evaluate(
        spark, payloads.parse_json_object("x", "text string, n double"), inputs
    ) == [None] * len(inputs)
    assert not any(evaluate(spark, payloads.is_json_object("x"), inputs))


def test_non_object_array_element_does_not_affect_other_elements(spark):
    cases = {
        '[{"id":"a"},7,{"id":"b"}]': ["a", None, "b"],
        '[{"id":"a","n":"x"},[{"id":"c"}],"{\\"id\\":\\"d\\"}",null]': [
            "a",
            None,
            None,
            None,
        ],
        "[]": [],
        "7": None,
    }
    ids = payloads.parse_json_object("x", "items array<struct<id: string, n: bigint>>")[
        "items"
    ]["id"]
    assert evaluate(spark, ids, [f'{{"items":{text}}}' for text in cases]) == list(
        cases.values()
    )
