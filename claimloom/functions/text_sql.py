"""DuckDB SQL reference implementations of the text functions and similarity score, for tests."""


def iso_date(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, '[1-9]\d{{3}}-\d\d?-\d\d?')"
        f" THEN try_strptime({text}, '%Y-%m-%d')::DATE END"
    )


def dayfirst_date(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d\d?/\d\d?/[1-9]\d{{3}}')"
        f" THEN try_strptime({text}, '%d/%m/%Y')::DATE END"
    )


def amount(text: str) -> str:
    number = f"replace(trim({text}, ' '), '.', '')"
    return (
        rf"CASE WHEN regexp_full_match({number}, '[+-]?\d+(,\d+)?')"
        f" THEN try_cast(replace({number}, ',', '.') AS DECIMAL(18, 2)) END"
    )


def total(amount_expr: str) -> str:
    return f"coalesce(sum({amount_expr}), 0)::DECIMAL(28, 2)"


def normal_code(text: str) -> str:
    lowercase = "abcdefghijklmnopqrstuvwxyz"
    return f"nullif(translate({text}, '{lowercase}. ', '{lowercase.upper()}'), '')"


def normalise_text_sql(text: str) -> str:
    return f"nullif(upper(trim(regexp_replace(strip_accents({text}), '[^A-Za-z0-9]+', ' ', 'g'))), '')"


def scored_pairs_sql(
    text_table: str, text: str, name_table: str, name: str, condition: str = "true"
) -> str:
    """Build SQL that joins `text_table` (``t``) to `name_table` (``n``) and adds ``similarity``.

    Names that fit in a 128-bit integer use bit-parallel LCS. Longer names fall back to a list that
    tracks, for each common subsequence length, its earliest possible end position in the name.
    """
    a, b = f"t.{text}", f"n.{name}"
    full_mask = f"((1::HUGEINT << length({b})) - 1)"
    bitwise_lcs = f"""length({b}) - bit_count(list_reduce(
        [coalesce(n.masks[instr({b}, c)], 0) FOR c IN string_split({a}, '')],
        lambda state, mask: ((state + (state & mask)) | (state & ~mask)) & {full_mask}, {full_mask}))"""
    list_lcs = f"""len(list_reduce(
        [[unicode(c)::BIGINT] FOR c IN string_split({a}, '')],
        lambda ends, c: [0] || list_filter(list_transform(ends, lambda place, k: least(
            ends[k + 1], place + nullif(instr(substr({b}, place + 1), chr(c[1]::INT)), 0))),
            lambda place: place IS NOT NULL),
        [0::BIGINT])) - 1"""
    return f"""(
        SELECT t.*, n.* EXCLUDE (masks), round_even(100 * (
            2 * (CASE WHEN n.masks IS NOT NULL THEN {bitwise_lcs} ELSE {list_lcs} END)
            / (length({a}) + length({b}))), 0)::INT AS similarity
        FROM (FROM {text_table} WHERE {text} IS NOT NULL) t
        JOIN (
            SELECT *, CASE WHEN length({name}) <= 120 THEN [
                list_sum([1::HUGEINT << (i - 1) FOR d, i IN string_split({name}, '') IF d = c])
                FOR c IN string_split({name}, '')] END AS masks
            FROM {name_table} WHERE {name} IS NOT NULL) n ON {condition})"""


def similar_pairs_sql(text_table: str, min_score: int, condition: str = "true") -> str:
    """Build a self-join of `text_table` (``text``, ``tag``) for pairs that reach `min_score`."""
    length_filter = f"""200 * least(length(text_a), length(text_b))
        >= {min_score - 1} * (length(text_a) + length(text_b))"""
    pairs_sql = scored_pairs_sql(
        f"(SELECT text AS text_a, tag AS tag_a FROM {text_table})",
        "text_a",
        f"(SELECT text AS text_b, tag AS tag_b FROM {text_table})",
        "text_b",
        f"{condition} AND {length_filter}",
    )
    return f"(FROM {pairs_sql} WHERE similarity >= {min_score})"
