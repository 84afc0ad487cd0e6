"""SQL identifier quoting."""


def quoted(name: str) -> str:
    """Quote a column or field name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"
