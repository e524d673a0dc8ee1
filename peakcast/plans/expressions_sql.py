"""Shared DuckDB expressions used by the reference SQL queries."""

_SPACES = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPACE = f"[{_SPACES}]"
NOT_SPACE = f"[^{_SPACES}]"

AUDIO_FEATURES = (
    "danceability, energy, key, loudness, mode, speechiness, acousticness, instrumentalness, liveness, valence, "
    "tempo, time_signature"
)
AUDIO_COLUMNS = f"explicit, duration_ms, popularity, {AUDIO_FEATURES}"


def strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def fold_to_ascii(text: str) -> str:
    return rf"regexp_replace(strip_accents({text}), '[^\x00-\x7F]', '', 'g')"


def strip_featured_artists(title: str, markers: str = "feat|with") -> str:
    return strip_whitespace(rf"string_split_regex({title}, '\(({markers}).*\)')[1]")


def normalize_title(title: str) -> str:
    words = f"""regexp_extract_all(translate({title}, '‘’´“”–', '''''''""-'), '{NOT_SPACE}+')"""
    capitalized = "CASE WHEN w[1] = '(' THEN '(' || upper(w[2]) || lower(w[3:]) ELSE upper(w[1]) || lower(w[2:]) END"
    joined = f"array_to_string(list_transform({words}, lambda w: {capitalized}), ' ')"
    return f"CASE WHEN {title} IS NOT NULL THEN coalesce({joined}, '') END"


def names(artists: str) -> str:
    return f"coalesce(list_filter(list_transform({artists}, lambda a: a.name), lambda n: n IS NOT NULL), [])"


def tier(position: str) -> str:
    return f"""CASE WHEN {position} BETWEEN 1 AND 100
        THEN len(list_filter([1, 5, 15, 30, 50, 75], lambda bound: {position} > bound))::INT ELSE -1 END"""


def tier_name(tier_index: str) -> str:
    return f"CASE WHEN {tier_index} >= 0 THEN 'Top ' || [1, 5, 15, 30, 50, 75, 100][{tier_index} + 1] END"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\pL\p{{Nd}}]+')"


def unaccented_tokens(text: str) -> str:
    return tokens(f"strip_accents({text})")
