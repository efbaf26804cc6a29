"""Allow or block pages by matching URLs against glob rules, in a single pass with no shuffle."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.llm.frames import with_struct_fields
from wearline.llm.shift_and import GlobAutomaton, escape
from wearline.llm.tasks import map_texts, broadcast_by_value

ALLOW, BLOCK = "allow", "block"

# Rules totalling this many bytes compile to a 64 MB automaton, broadcast to every executor.
MAX_RULE_BYTES = 2**20

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A ``glob`` (see ``GlobAutomaton``) for the dot-prefixed host and path, e.g. ``.a.org/b``."""

    name: str
    glob: str
    verdict: str = BLOCK


def site_rules(verdicts: dict[str, str]) -> list[UrlRule]:
    """Build rules from ``{"host/path": verdict}``, ordered longest first.

    Each rule matches its host and all subdomains, and treats its path as a prefix.
    """
    names = sorted(verdicts, key=len, reverse=True)
    globs = (
        f"*.{escape(name)}**" if "/" in name else f"*.{escape(name)}/**"
        for name in names
    )
    return [UrlRule(name, glob, verdicts[name]) for name, glob in zip(names, globs)]


def _build_block_rules(name: str, template: str, keywords: str) -> list[UrlRule]:
    return [UrlRule(name, template.format(keyword)) for keyword in keywords.split()]


# URL categories that rarely contain useful training text.
LOW_VALUE_RULES = (
    *_build_block_rules(
        "spam_host", "*[.-]{}[.-]*/**", "spam linkfarm clickbait warez viagra pills"
    ),
    *_build_block_rules(
        "gambling_host",
        "*[.-]{}[.-]*/**",
        "casino casinos poker bet bets betting jackpot",
    ),
    *_build_block_rules("adult_host", "*[.-]{}*/**", "porn xxx adult[.-]"),
    *_build_block_rules(
        "advertising_host", ".{}[.-]*.*/**", "ads adserver banner tracker"
    ),
    *_build_block_rules(
        "numeric_host", ".[0-9]*.[0-9]*.[0-9]*.{}/**", "[0-9] [0-9][0-9] [12][0-9][0-9]"
    ),
    *_build_block_rules(
        "account_page", "**/{}", "login logout signin signup cart checkout wp-login.php"
    ),
    *_build_block_rules(
        "account_page", "**/{}/**", "login signin cart checkout wp-admin cgi-bin"
    ),
    *_build_block_rules("site_map", "**/{}", "robots.txt sitemap*.xml"),
    *_build_block_rules(
        "binary_file", "**/*.{}", "exe dll msi apk dmg iso zip rar 7z gz torrent"
    ),
    *_build_block_rules(
        "media_file", "**/*.{}", "jpg jpeg png gif svg ico mp[34] avi css js woff woff2"
    ),
)


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and raw path. Both are empty if the URL has no ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, i), F.lit(""))
        for i in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def raw_url(url: Column) -> Column:
    """Concatenate the host and path returned by ``split_url``."""
    return F.concat(*split_url(url))


def canonical_url(url: Column) -> Column:
    """Return the host and path, normalised so that equivalent URLs can't bypass a rule.

    User info, port and a trailing dot are stripped from the host. The path is percent-decoded where
    possible and lowercased, and its empty, ``.`` and ``..`` segments are resolved. An empty path
    becomes ``/``.
    """
    host, path = split_url(url)
    decoded = F.coalesce(
        F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path
    )
    clean_path = F.regexp_replace(
        F.concat(F.lit("/"), F.lower(decoded)), r"/\.?(?=/)", ""
    )
    hostname = F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*+)?\z", "")
    return F.concat(
        hostname,
        F.when(clean_path.contains("/.."), _resolve_path(clean_path)).otherwise(
            clean_path
        ),
    )


def _resolve_path(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    resolved = F.aggregate(
        F.split(F.substr(path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
    return F.coalesce(F.nullif(resolved, F.lit("")), F.lit("/"))


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    url: Column | None = None,
    default: str | None = ALLOW,
) -> DataFrame:
    """Add ``rule`` (the name of the first matching rule, or null) and its ``verdict``.

    Rules are matched against ``url``, a host-and-path expression that defaults to the
    ``canonical_url`` of the ``url`` column. Unmatched pages get the ``default`` verdict, and a null
    or malformed URL has an empty host. Each row is matched independently and in full, so
    duplicates, null ids and empty tables need no special handling.
    """
    if sum(len(rule.glob.encode()) + 1 for rule in rules) > MAX_RULE_BYTES:
        raise ValueError(
            f"Apply rules of more than {MAX_RULE_BYTES} bytes in several calls"
        )
    names = pa.array([*(rule.name for rule in rules), None], pa.string())
    verdicts = pa.array([*(rule.verdict for rule in rules), default], pa.string())
    outcomes = pa.StructArray.from_arrays([names, verdicts], ["rule", "verdict"])
    broadcast = broadcast_by_value(
        pages.sparkSession, (GlobAutomaton([rule.glob for rule in rules]), outcomes)
    )

    def match_rules(urls: pa.Array) -> pa.Array:
        automaton, outcomes = broadcast.value
        return outcomes.take(automaton.first_match(urls).fill_null(len(outcomes) - 1))

    prefixed_url = F.concat(
        F.lit("."), canonical_url(F.col("url")) if url is None else url
    )
    return with_struct_fields(
        pages, map_texts(prefixed_url, match_rules, "rule string, verdict string")
    )
