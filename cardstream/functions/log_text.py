"""Fixed-order log text of records, as the jobs print them.

The text looks like JSON but is not: names are upper-cased, values are
inserted without escaping, a null string prints as ``null`` inside its quotes
and numbers print as the shortest decimal that reads back as the same double
(``-20.0``, ``1.0E7``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(x: Column) -> Column:
    """Shortest decimal that reads back as the same number; ``null`` for null.

    The cast to string finds it but for some numbers with an exponent, which older Java
    versions write with 16 digits or more (``2.0000000000000003E23``). Their digits are rounded
    to 15 places, then to 16 and 17, until the number is the same.
    """
    text = x.cast("string")
    digits = F.substring_index(text, "E", 1)
    power = F.concat(F.lit("E"), F.substring_index(text, "E", -1))
    # digits such as 9.999999999999999 round up to the next power of ten
    ten = F.concat(F.when(x < 0, "-1.0E").otherwise("1.0E"), (F.substring_index(text, "E", -1).try_cast("int") + 1).cast("string"))
    shorter = [F.when(ten.try_cast("double") == x, ten)]
    for places in (15, 16, 17):
        rounded = F.round(digits.try_cast("decimal(20,18)"), places - 1).cast("string")
        tried = F.concat(F.regexp_replace(rounded, r"(\.[0-9]+?)0*$", "$1"), power)
        shorter.append(F.when((tried.try_cast("double") == x) & (F.abs(rounded.try_cast("double")) < 10), tried))
    long = text.contains("E") & (F.length(F.regexp_replace(digits, "[-.]", "")) >= 16)
    return F.coalesce(F.when(long, F.coalesce(*shorter)), text, F.lit("null"))


def string_text(s: Column) -> Column:
    return F.coalesce(s, F.lit("null"))


def log_record(*members: tuple[str, Column, str]) -> Column:
    """``{"NAME":value,...}`` from ``(name, column, kind)``; kind is 'str' or 'num'."""
    parts: list[Column] = []
    for i, (name, col, kind) in enumerate(members):
        sep = "{" if i == 0 else ","
        if kind == "str":
            parts += [F.lit(f'{sep}"{name}":"'), string_text(col), F.lit('"')]
        else:
            parts += [F.lit(f'{sep}"{name}":'), number_text(col)]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def transaction_line(client_pin: Column, req_amt: Column, merchant: Column, utime: Column) -> Column:
    return log_record(
        ("CLIENTPIN", client_pin, "str"),
        ("REQAMT", req_amt, "num"),
        ("MERCHANT", merchant, "str"),
        ("UTIME", utime, "str"),
    )


def average_line(client_pin: Column, avg_req_amt: Column) -> Column:
    return log_record(("CLIENTPIN", client_pin, "str"), ("AVGREQAMT", avg_req_amt, "num"))


def accumulator_line(client_pin: Column, count: Column, total: Column) -> Column:
    return log_record(
        ("CLIENTPIN", client_pin, "str"),
        ("COUNT", count, "num"),
        ("SUM", total, "num"),
    )


def pair_line(
    client_pin: Column,
    cafe_req_amt: Column,
    cafe_merchant: Column,
    cafe_utime: Column,
    supermarket_req_amt: Column,
    supermarket_merchant: Column,
    supermarket_utime: Column,
) -> Column:
    return log_record(
        ("CLIENTPIN", client_pin, "str"),
        ("CAFEREQAMT", cafe_req_amt, "num"),
        ("CAFEMERCHANT", cafe_merchant, "str"),
        ("CAFEUTIME", cafe_utime, "str"),
        ("SUPERMARKETREQAMT", supermarket_req_amt, "num"),
        ("SUPERMARKETMERCHANT", supermarket_merchant, "str"),
        ("SUPERMARKETUTIME", supermarket_utime, "str"),
    )


def labelled(label: str, key: Column, text: Column) -> Column:
    """``[label]: key, text`` -- a null key prints as ``null``."""
    return F.concat(F.lit(f"[{label}]: "), string_text(key), F.lit(", "), text)
