"""Reference SQL (DuckDB dialect) for message validation."""

_WS = (r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}"
       r"\x{3000}]")

VALIDATE_MESSAGES_SQL = f"""
SELECT message_id, t AS text,
       CASE WHEN length(t) = 0 THEN 'empty' WHEN length(t) > 300 THEN 'too_long' END AS error
FROM (SELECT message_id, coalesce(regexp_replace(any_value(text), '^{_WS}+|{_WS}+$', '', 'g'), '') AS t
      FROM chat_messages GROUP BY message_id)
"""
