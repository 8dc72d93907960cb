"""Text helpers: Unicode-aware trimming and the supplier order message."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property
# (spaces, tabs, line breaks, no-break space, ideographic space, ...).
_EDGE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def unicode_trim(text: Column) -> Column:
    """Remove leading and trailing Unicode white space, no-break space included."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


# The order message sent to a supplier: a newline, then each line indented by
# four spaces and ended by a newline, and finally four spaces alone.
SUPPLIER_MESSAGE_LINES = [
    "Dear Supplier,",
    "",
    "We would like to place an order for the following:",
    "",
    "Product: {product}",
    "Quantity: {quantity}",
    "",
    "Please confirm availability and delivery date.",
    "",
    "Best regards,",
    "{sender}",
]


def supplier_subject(product: Column) -> Column:
    return F.concat(F.lit("Order Request: "), product)


def supplier_body(product: Column, quantity: Column, sender: Column) -> Column:
    """The message body; a NULL sender gives an empty name line, and no price appears."""
    values = {
        "product": F.coalesce(product, F.lit("")),
        "quantity": F.coalesce(quantity.cast("string"), F.lit("")),
        "sender": F.coalesce(sender, F.lit("")),
    }
    parts = [F.lit("\n")]
    for line in SUPPLIER_MESSAGE_LINES:
        parts.append(F.lit("    "))
        for i, piece in enumerate(re.split(r"\{(\w+)\}", line)):
            if i % 2:
                parts.append(values[piece])
            elif piece:
                parts.append(F.lit(piece))
        parts.append(F.lit("\n"))
    parts.append(F.lit("    "))
    return F.concat(*parts)
