"""Strict email address validation, complementing the simple pattern that cleansing uses.

Accepts the dot-atom form of RFC 5322 with the Unicode extensions of RFC 6531, on a public host name
within the length limits of RFC 5321. Quoted local parts and address literals are rejected.
Surrounding whitespace and a display name, as in ``Ann <ann@example.com>``, are stripped first.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.functions.rules import first_violation
from tierline.functions.text import is_valid_stored_email, normalize_email

MAX_SUBMITTED = 2048
MAX_ADDRESS = 254
MAX_LOCAL_PART = 64
MAX_LABEL = 63

# Special-use top-level domains that never receive mail (RFC 6761, 6762 and 7686).
RESERVED_DOMAINS = ("arpa", "invalid", "local", "localhost", "onion", "test")

# The role mailboxes of RFC 2142, whose names are case-insensitive.
ROLE_MAILBOXES = (
    *("abuse", "ftp", "hostmaster", "info", "marketing", "news", "noc", "postmaster"),
    *("sales", "security", "support", "usenet", "uucp", "webmaster", "www"),
)

_ATOM_SYMBOLS = r"!#$%&'*+/=?^_`{|}~\-"
_VISIBLE_NON_ASCII = r"[^\x00-\x7f\p{Z}\p{C}]"
_DISPLAY_NAME_PATTERN = (
    rf"""(?U)^(?:[\w\s{_ATOM_SYMBOLS}]*+|\s*+"[^"]++"\s*+)<(.+)>\s*+\z"""
)


def validate_addresses(
    df: DataFrame, reserved_domains: tuple[str, ...] = RESERVED_DOMAINS
) -> DataFrame:
    """Add each ``email``'s first rule violation as ``problem`` or, if valid, its ``normalized`` form.

    The normalized form is in Unicode NFC, with the domain lowercased and decoded from Punycode.
    """
    submitted = F.when(F.length("email") <= MAX_SUBMITTED, F.col("email"))
    without_display_name = F.regexp_replace(submitted, _DISPLAY_NAME_PATTERN, "$1")
    address = F.regexp_replace(without_display_name, r"(?U)^\s+|\s+\z", "")
    local, host = F.col("_local"), F.col("_host")
    parsed = (
        df.withColumn("_address", address)
        .withColumn("_local", _normalize_nfc(F.substring_index("_address", "@", 1)))
        .withColumn(
            "_host",
            F.lower(_convert_idna("toASCII", F.substring_index("_address", "@", -1))),
        )
        .withColumn("_domain", _convert_idna("toUnicode", host))
    )
    host_length = F.greatest(F.octet_length(host), F.octet_length("_domain"))
    rules = {
        "missing_or_oversized": F.isnotnull("_address"),
        "not_one_at_sign": F.col("_address").rlike(r"^[^@]*@[^@]*\z"),
        "local_part_length": F.length(local).between(1, MAX_LOCAL_PART),
        "local_part_characters": local.rlike(
            rf"^(?!\p{{M}})[A-Za-z0-9.{_ATOM_SYMBOLS}{_VISIBLE_NON_ASCII}]+\z"
        ),
        "local_part_dots": ~local.rlike(r"^\.|\.\.|\.\z"),
        "domain_syntax": host.rlike(r"^[a-z0-9.-]+\z")
        & ~host.rlike(rf"(^|\.)[.-]|[.-](\.|\z)|[^.]{{{MAX_LABEL + 1}}}")
        & ~F.col("_domain").rlike(r"(^|\.)[^.]{2}--|[^\p{L}\p{M}\p{Nd}.-]"),
        "domain_not_public": host.rlike(r"\.[^.]*[a-z]\z"),
        "domain_reserved": ~F.substring_index(host, ".", -1).isin(
            list(reserved_domains)
        ),
        "address_length": F.octet_length(local) + 1 + host_length <= MAX_ADDRESS,
    }
    mailbox = F.when(F.lower(local).isin(*ROLE_MAILBOXES), F.lower(local)).otherwise(
        local
    )
    normalized = F.when(F.isnull("problem"), F.concat_ws("@", mailbox, "_domain"))
    validated = parsed.withColumn("problem", first_violation(rules))
    return validated.select(*df.columns, normalized.alias("normalized"), "problem")


def compare_with_cleansing(validated: DataFrame) -> DataFrame:
    """Add each email's strict and pattern validation results, and whether they ``disagree``.

    If an address passes only strict validation, nightly cleansing would quarantine its customer.
    """
    strict_valid = F.isnull("problem")
    pattern_valid = is_valid_stored_email(normalize_email("email"))
    results = {"strict_valid": strict_valid, "pattern_valid": pattern_valid}
    return validated.withColumns({**results, "disagree": strict_valid != pattern_valid})


def _convert_idna(method: str, domain: Column) -> Column:
    """Convert an internationalized domain with the JVM's IDNA codec, returning null on failure."""
    converted = F.try_reflect(F.lit("java.net.IDN"), F.lit(method), domain)
    return F.when(domain.rlike(r"[^\x00-\x7f]|xn--"), converted).otherwise(domain)


def _normalize_nfc(text: Column) -> Column:
    """Normalize to Unicode NFC, which Spark lacks. Only the rare non-ASCII values go to Python."""

    @F.pandas_udf("string")
    def nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return F.coalesce(nfc(F.when(F.octet_length(text) > F.length(text), text)), text)
