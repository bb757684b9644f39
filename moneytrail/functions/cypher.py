"""Cypher statements that merge a transfer into a graph database."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from moneytrail.functions.amounts import fixed_text

# Existing graph loaders expect these exact formats, including whitespace. <name> is a column placeholder.
PATH_MERGE = (
    "MERGE (custA:Customer {custId:<src_customer_id>,name:<src_customer_name>})-[:OWNS]->"
    "(acctA:Account {accountNumber:<src_account>, cardNumber:<src_card> , expiration:<src_expiration>})"
    "-[r:TRANSFER_TO {amount:<amount>}]->"
    "(acctB:Account {accountNumber:<dst_account>, cardNumber:<dst_card> , expiration:<dst_expiration>})"
    "<-[:OWNS]-(custB:Customer {custId:<dst_customer_id>,name:<dst_customer_name>})"
)
ACCOUNT_MERGE = (
    "MERGE (accountFrom:Account {accountNum:<src_account>})"
    "-[r:TRANSFER_TO {amount:<amount>}]->"
    "(accountTo:Account {accountNum:<dst_account>})"
)

_PLACEHOLDER = re.compile(r"<(\w+)>")
_ESCAPES = {"\\": "\\\\", "'": "\\'", "\n": "\\n", "\r": "\\r"}


def string_literal(text: Column) -> Column:
    """Build a single-quoted Cypher string literal, escaping backslashes, single quotes and line breaks."""
    for character, escape in _ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(escape))
    return F.concat(F.lit("'"), text, F.lit("'"))


def render_with_literals(template: str) -> Column:
    """Render ``template`` as one self-contained statement per row, with column values inlined as literals."""
    prefix, *tokens = _PLACEHOLDER.split(template)
    parts = [F.lit(prefix)]
    for col_name, suffix in zip(tokens[::2], tokens[1::2]):
        formatter = fixed_text if col_name == "amount" else string_literal
        parts += [formatter(F.col(col_name)), F.lit(suffix)]
    return F.concat(*parts)


def render_with_parameters(template: str) -> str:
    """Build an UNWIND statement that applies ``template`` to every map in the list parameter ``rows``."""
    return "UNWIND $rows AS row " + _PLACEHOLDER.sub(r"row.\1", template)
