"""JSON codec for transaction messages, as Spark column expressions.

Decoding rules (lenient like the producers' consumers, strict about syntax):

* a body must start with one complete JSON object, white space before it
  allowed; what follows the object is ignored. Arrays, single-quoted members,
  truncated text and empty text are errors;
* each field takes the value of the *last* member named by one of its two
  declared spellings (``ClientPin`` / ``CLIENTPIN`` ...); other spellings and
  unknown members are ignored;
* an amount may be a JSON number or a decimal number as text; any other text
  is an error, also under a spelling that does not supply the amount;
* strings keep their exact (unescaped) text.

The body is parsed once into ``map<string,string>``, which keeps repeated members
in body order. :func:`cardstream.operators.transactions.decode` assembles these
expressions so that each is computed once per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardstream.schemas import TRANSACTION_FIELDS

# Jackson-compatible strictness: no single quotes, no NaN/Infinity literals.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# What a second reading of a rejected body allows besides.
LENIENT_OPTIONS = JSON_OPTIONS | {"allowSingleQuotes": "true"}

# A decimal number, with white space around it.
_NUMBER = r"\A\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def parse_members(value: Column) -> Column:
    """The object's members as ``map<string,string>``; null when the text does not start with an object."""
    return F.from_json(value, "map<string,string>", JSON_OPTIONS)


def parse_members_leniently(value: Column) -> Column:
    """As :func:`parse_members`, also for single quotes and for an object that is alone in a list.

    Member names are in lower case, so that any case names a field.
    """
    alone = F.from_json(value, "array<map<string,string>>", LENIENT_OPTIONS)
    listed = F.when(F.size(alone) == 1, alone[0])
    members = F.when(F.regexp_like(value, F.lit(r"\A\s*\[")), listed).otherwise(F.from_json(value, "map<string,string>", LENIENT_OPTIONS))
    # a map may hold a name twice here, the last one counting, which map functions would refuse
    return F.transform(F.map_entries(members), lambda m: F.struct(F.lower(m["key"]).alias("key"), m["value"].alias("value")))


def may_hold_string(value: Column, texts: list[str] | tuple[str, ...]) -> Column:
    """Exact pre-test on the raw body: could one of its strings equal one of ``texts``?

    A JSON string equal to ``t`` appears literally in the body unless it is
    written with escapes; for texts without quote, backslash, slash or control
    characters the only possible escape is ``\\u``. So a body that contains
    neither ``t`` nor ``\\u`` cannot hold ``t``, and need not be parsed.
    Returns a true literal when a text could be escaped otherwise.
    """
    test = F.lit(False)
    for t in texts:
        if any(ch in t for ch in '"\\/') or any(ord(ch) < 0x20 for ch in t):
            return F.lit(True)
        test = test | value.contains(t)
    return test | value.contains("\\u")


def _spellings(column: str, lenient: bool = False) -> tuple[str, ...]:
    names = next(s for s in TRANSACTION_FIELDS if s[0] == column)[1:]
    return tuple({n.lower() for n in names}) if lenient else names


def last_member(members: Column, column: str, lenient: bool = False) -> Column:
    """Key and value of the last member that names the field, or null."""
    entries = members if lenient else F.map_entries(members)
    named = F.filter(entries, lambda m: m["key"].isin(*_spellings(column, lenient)))
    return F.try_element_at(named, F.lit(-1))


def status_column(value: Column, members: Column, lenient: bool = False) -> Column:
    """``'null'``, ``'error'`` or ``'ok'`` for a body and its parsed members."""
    bad_amount = F.exists(
        members if lenient else F.map_entries(members),
        lambda m: m["key"].isin(*_spellings("req_amt", lenient)) & m["value"].isNotNull() & ~m["value"].rlike(_NUMBER),
    )
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(members.isNull() | bad_amount, F.lit("error"))
        .otherwise(F.lit("ok"))
    )


def transaction_json(client_pin: Column, req_amt: Column, merchant: Column, utime: Column) -> Column:
    """Canonical transaction JSON; null fields are written as JSON null."""
    return F.to_json(
        F.struct(
            client_pin.alias("ClientPin"),
            req_amt.alias("ReqAmt"),
            merchant.alias("Merchant"),
            utime.alias("UTime"),
        ),
        {"ignoreNullFields": "false"},
    )


def record_json(**members: Column) -> Column:
    """JSON object with the given member names, nulls written explicitly."""
    return F.to_json(
        F.struct(*[c.alias(name) for name, c in members.items()]),
        {"ignoreNullFields": "false"},
    )
