"""Parse the feed, date and target table from delivered file names. All matching is case-sensitive."""

from adlog.functions.text import let, literal

# Keywords that identify a feed in a file name.
FEED_KEYWORDS = ("Rich", "Standard", "Conversion", "Match")


def base_name(path: str) -> str:
    """Return the text after the last slash, which identifies the file in the ledger."""
    return f"substring_index({path}, '/', -1)"


def parent_folder(path: str) -> str:
    """Return the text before the last slash, or an empty string if there is no slash."""
    return f"substring({path}, 1, length({path}) - length({base_name(path)}) - 1)"


def is_wanted_delivery(name: str) -> str:
    """Check that the file is not a completion marker, the server's info file or a test export."""
    return f"(NOT endswith({name}, 'done') AND {name} <> 'info' AND NOT contains({name}, 'test'))"


def is_archive(name: str) -> str:
    """Check whether the file is an archive to extract."""
    return f"endswith({name}, 'zip')"


def is_loadable(name: str, feed: str) -> str:
    """Check whether the loader for ``feed`` accepts this file name."""
    if feed == "Standard":
        return f"contains({name}, 'Standard')"
    if feed == "Match":
        return f"(startswith({name}, 'MM') AND NOT contains({name}, 'CityMatchFile'))"
    return f"(endswith({name}, 'csv') AND NOT contains({name}, 'Standard'))"


def count_feed_keywords(name: str) -> str:
    """Count the distinct feed keywords in the file name."""
    return (
        "("
        + " + ".join(
            f"int(contains({name}, {literal(word)}))" for word in FEED_KEYWORDS
        )
        + ")"
    )


def feed_of(name: str) -> str:
    """Infer the feed from the file name. Return null unless exactly one feed keyword matches."""
    branches = " ".join(
        f"WHEN contains({name}, {literal(word)}) THEN {literal(word)}"
        for word in FEED_KEYWORDS
    )
    return f"CASE WHEN {count_feed_keywords(name)} > 1 THEN NULL {branches} END"


def file_date(name: str) -> str:
    """Parse the date from a ``_YYMMDD`` or ``YYMMDD_NN`` suffix before the file extensions, or return null.

    Years 69 to 99 map to 1969 to 1999.
    """
    suffix = f"right(replace(replace({name}, '.csv', ''), '.zip', ''), 9)"
    digits = rf"regexp_extract({suffix}, r'(?<=_)[0-9]{{6}}\z|^[0-9]{{6}}(?=_[0-9]{{2}}\z)', 0)"
    year = "if(digits >= '69', '19', '20') || left(digits, 2)"
    return let(
        "digits",
        digits,
        f"try_cast(concat_ws('-', {year}, substring(digits, 3, 2), right(digits, 2)) AS DATE)",
    )


def lookup_table_of(name: str) -> str:
    """Derive the target lookup table from the file name."""
    return f"regexp_replace(replace({name}, 'MM_CLD_Match_', ''), '(?s)Match[Ff]ile.*', '')"


def advertiser_table_of(advertiser_name: str) -> str:
    """Return the name of the table that stores an advertiser's impressions and clicks."""
    return f"concat('Std_', replace({advertiser_name}, ' ', '_'))"


def safe_folder_name(name: str) -> str:
    """Build a short, recognisable folder name that is valid and unique on every file system."""
    readable_prefix = (
        f"substring(replace(replace(url_encode({name}), '%', ''), '*', ''), 1, 64)"
    )
    return f"concat({readable_prefix}, '-', hex(xxhash64({name})))"
