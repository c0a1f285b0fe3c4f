"""String normalization."""

from balcao.functions.expressions import quoted

# Portuguese honorifics that prefix names in the customer data.
HONORIFICS = ("Sr", "Sra", "Srta", "Dr", "Dra")


def normalize_name(name: str) -> str:
    """Strip one leading honorific from a name and capitalize each space-separated word."""
    honorific_pattern = quoted(rf"^(?:{'|'.join(HONORIFICS)})\.\s+")
    return f"initcap(regexp_replace({name}, {honorific_pattern}, ''))"


def normalize_id(identifier: str) -> str:
    """Trim and lowercase an ID to remove inconsistencies from manual entry."""
    return f"lower(trim({identifier}))"
