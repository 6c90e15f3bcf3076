"""Tests for request body validation. The malformed bodies are synthetic test data."""

import json
import random
from datetime import date

from tests.rows import create_order_request, make_request
from tests.support import collect_by_key, money, table, values
from tierline.functions.json_fields import is_present, json_string, with_json_fields
from tierline.operators import addresses, requests
from tierline.sources.inputs import create_literal_df


def get_violations(spark, method, bodies) -> dict:
    rows = [
        make_request(request_id, method, "customers", body)
        for request_id, body in enumerate(bodies)
    ]
    validated_df = requests.validate_customers(table(spark, "api_requests", rows))
    return dict(
        zip(
            bodies,
            collect_by_key(validated_df, "request_id", "violations").values(),
            strict=True,
        )
    )


def test_body_must_be_single_well_formed_json_object(spark):
    bodies = [
        *(None, "", " ", "null", "3", '"text"', "[]", "[{}]", "{", '{"name": "cut'),
        *(
            "{} x",
            "{}{}",
            "{},{}",
            "{}]",
            '{}],"x":[{}',
            '{},{"_seal":"0"}]}',
            "{} // note",
        ),
        *(
            "{'name': 'a'}",
            "{name: 1}",
            '{"a": NaN}',
            '{"a": 01}',
            '{"a": 1,}',
            '{"a": "\t"}',
        ),
        *(
            '{"a": "\\q"}',
            '{"name": "\\q"}',
            '{"name": tru}',
            '{"city": {"k": 1, "k": 2}, "x": }',
        ),
    ]
    assert get_violations(spark, "PUT", bodies) == dict.fromkeys(bodies, ["body"])


def test_fuzzed_bodies_match_strict_json_parser(spark):
    rng = random.Random(4)
    valid_body = r'{"name": "A \"b\" \\ \u00e9", "n": [-1.5e3, null, {"name": 0}], "city": 12, "t": true}'
    bodies = {json.dumps({"name": 'long \\"' * 50_000})}
    for _ in range(20_000):
        chars = list(
            valid_body[
                : rng.choice(
                    [len(valid_body)] * 9 + [rng.randrange(1, len(valid_body))]
                )
            ]
        )
        for _ in range(rng.randint(1, 2)):
            chars[rng.randrange(len(chars))] = rng.choice(
                [*'"\\{}[]:,0e.- \n', "", "null"]
            )
        bodies.add("".join(chars))

    def reference_parse(body: str) -> tuple:
        try:
            payload = json.loads(body)
        except ValueError:
            return False, None, False
        name = payload.get("name")
        return True, name if isinstance(name, str) else None, "city" in payload

    bodies = [body for body in bodies if body.startswith("{")]
    parsed_df = with_json_fields(
        create_literal_df(spark, zip(bodies), "body string"), "body", ["name", "city"]
    )
    fields = parsed_df.fields
    actual_df = parsed_df.select(
        "body",
        fields.isNotNull(),
        json_string(fields["name"]),
        is_present(fields["city"]),
    )
    assert {row[0]: row[1:] for row in values(actual_df)} == {
        body: reference_parse(body) for body in bodies
    }


def test_patch_field_validation(spark):
    expected = {
        " {}\n": [],
        '{"phone": null, "city": "", "extra": {"name": 1, "name": 2}, "_seal": 1, "Name": 1}': [],
        '{"name": null, "email": null}': ["name", "email"],
        '{"city": [], "phone": 12345, "email": true, "name": 7}': [
            *requests.CUSTOMER_FIELDS
        ],
        '{"name": 1, "name": "last"}': [],
        '{"name": "first", "n\\u0061me": null}': ["name"],
        '{"email": "a@b.co\\n"}': ["email"],
        '{"email": " a@b.co"}': ["email"],
        '{"email": "A\\u0040b.CO", "name": " "}': [],
        '{"city": {"k": 1, "k": 2}, "name": "fine"}': ["city"],
        '{"city": [{"k": 1, "k": 2}, 3], "name": "fine"}': ["city"],
        '{"city": {"in": {"k": 1, "k": 2}, "name": 1}, "phone": "1"}': ["city"],
        json.dumps({"name": "😀" * 200, "phone": "1" * 30, "city": "é" * 120}): [],
        json.dumps({"name": "😀" * 201, "phone": "1" * 31}): ["name", "phone"],
        json.dumps({"city": "é" * 121}): ["city"],
        json.dumps({"email": "a" * 250 + "@b.co"}): [],
        json.dumps({"email": "a" * 251 + "@b.co"}): ["email"],
    }
    assert get_violations(spark, "PUT", list(expected)) == expected


def test_insert_requires_name_and_email(spark):
    expected = {"{}": ["name", "email"], '{"name": "", "email": "a@b.co"}': ["name"]}
    assert get_violations(spark, "POST", list(expected)) == expected


def parse_field_values(spark, field, json_literals) -> dict:
    """Map each JSON literal to its parsed value as ``field`` of an otherwise valid order."""
    rows = [
        create_order_request(request_id, 1, **{field: "?"})
        for request_id in range(len(json_literals))
    ]
    rows = [
        row | {"body": row["body"].replace('"?"', literal)}
        for row, literal in zip(rows, json_literals)
    ]
    validated_df = requests.validate_orders(table(spark, "api_requests", rows))
    results = collect_by_key(validated_df, "request_id", field, "violations").values()
    assert all(
        violations == ([field] if value is None else [])
        for value, violations in results
    )
    return dict(zip(json_literals, [value for value, _ in results], strict=True))


def test_quantity_parsing(spark):
    valid = {
        "2": 2,
        "2.0": 2,
        '"2"': 2,
        '"002.000"': 2,
        "1e2": 100,
        "2.5E+7": 25_000_000,
        "100.0": 100,
    }
    valid["2147483647"] = 2**31 - 1
    invalid = [
        "0",
        "-1",
        "1.5",
        "2147483648",
        "1e400",
        "1e-400",
        "true",
        "null",
        "[1]",
        '""',
        '"1e2"',
    ]
    invalid += [
        '" 1"',
        '"+1"',
        '"1."',
        '"1\\n"',
        '"१"',
        '"1.' + "0" * 50 + '1"',
        "1." + "0" * 50 + "1",
    ]
    assert parse_field_values(
        spark, "quantity", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_amounts_are_rounded_half_up_before_validation(spark):
    valid = {
        "0.005": "0.01",
        "1.005": "1.01",
        '"2.675"': "2.68",
        "1e7": "10000000",
        "5e-3": "0.01",
    }
    valid["9999999999.994"] = "9999999999.99"
    valid |= {'"0.' + "9" * 60 + '"': "1", '"' + "0" * 50 + '1"': "1"}
    valid |= {"1.004" + "9" * 50: "1.00", "1.00499999999999999999e0": "1.00"}
    invalid = ["0.004", "0", "-0.5", "9999999999.995", "1e99", "1e-999999999"]
    invalid += ['"12,50"', '".5"', '"NaN"', "{}", "9" * 60]
    expected = {
        literal: money(amount) for literal, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert parse_field_values(spark, "amount", list(expected)) == expected


def test_date_parsing(spark):
    valid = {'"2024-02-29"': date(2024, 2, 29), '"0001-01-01"': date.min}
    valid['"1582-10-10"'] = date(1582, 10, 10)
    invalid = ['"2025-02-29"', '"2025"', '"2025-7-1"', '"2025-07-01 "']
    invalid += ['"2025-07-01T00:00"', "20250701"]
    assert parse_field_values(
        spark, "order_date", [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_email_address_validation_and_normalization(spark):
    normalized_by_email = {
        "Ann.Lee@Example.COM": "Ann.Lee@example.com",
        " \tann@example.com\n": "ann@example.com",
        "Ann Lee <ann@example.com>": "ann@example.com",
        '"Lee, Ann" < ann@example.com > ': "ann@example.com",
        "PostMaster@example.com": "postmaster@example.com",
        "o'neil+{x}@a-b.example.com": "o'neil+{x}@a-b.example.com",
        "e\u0301@BÜCHER.example": "\u00e9@bücher.example",
        "a@xn--bcher-kva.example": "a@bücher.example",
        "a" * 64 + "@example.com": "a" * 64 + "@example.com",
    }
    emails_by_error = {
        "missing_or_oversized": [None, "a" * 3000],
        "not_one_at_sign": ["", "ann", "a@b@example.com"],
        "local_part_length": ["@example.com", "a" * 65 + "@example.com"],
        "local_part_characters": [
            "a b@x.com",
            '"a"@x.com',
            "a\u00a0b@x.com",
            "\u0301a@x.com",
        ],
        "local_part_dots": [".a@x.com", "a.@x.com", "a..b@x.com"],
        "domain_syntax": [
            "a@",
            "a@x..com",
            "a@-x.com",
            "a@x-.com",
            "a@x.com.",
            "a@x_y.com",
        ],
        "domain_not_public": ["a@intranet", "a@10.0.0.1"],
        "domain_reserved": ["a@shop.test", "a@printer.LOCAL"],
        "address_length": ["a" * 64 + "@" + ("b" * 63 + ".") * 3 + "com"],
    }
    emails_by_error["domain_syntax"] += [
        "a@[10.0.0.1]",
        "a@ab--c.com",
        "a@☃.com",
        f"a@{'b' * 64}.com",
    ]
    expected = {
        email: (normalized, None) for email, normalized in normalized_by_email.items()
    }
    expected |= {
        email: (None, error)
        for error, emails in emails_by_error.items()
        for email in emails
    }

    validated_df = addresses.validate_addresses(
        create_literal_df(spark, zip(expected), "email string")
    )
    assert collect_by_key(validated_df, "email", "normalized", "problem") == expected
    is_mismatch = collect_by_key(
        addresses.compare_with_cleansing(validated_df), "email", "disagree"
    )
    assert is_mismatch["a..b@x.com"] and is_mismatch["o'neil+{x}@a-b.example.com"]
    assert not is_mismatch["Ann.Lee@Example.COM"] and not is_mismatch["ann"]
