"""Judge page addresses by allow and block rules, and carry the judgement over to their aliases.

Pages that redirect to each other or name the same canonical address are one page under
several addresses.  Those links, with addresses that differ only in scheme, fragment,
tracking parameters or a closing slash, are the edges of a graph; its components are the
sets of aliases.  A page with a rule of its own keeps that verdict.  Any other page is
blocked if an alias is blocked by a rule, unless an alias is explicitly allowed.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import connected_components, join_hot
from tidewater.session import shared_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
TRACKING = r"(?<=[?&])(utm_[a-z]+|gclid|fbclid)=[^&]*(&|$)"


def _rest(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first "://", up to "/", "?", "#" or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end; else empty."""
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def normal_form(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters and closing slash."""
    query = F.regexp_replace(F.regexp_extract(_rest(url), r"^[^?#]*(\?[^#]*)?", 1), TRACKING, "")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), F.regexp_replace(query, "[?&]$", ""))


def _without_dots(path: Column) -> Column:
    """A path that starts with "/", with its "." and ".." steps taken."""
    def walk(done: Column, step: Column) -> Column:
        back = F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(step == "..", back).when(step == ".", done).otherwise(F.concat(done, F.array(step)))

    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), walk), "/")


#: character references with a name that an address may need
NAMED = {"amp": "&", "quot": '"', "apos": "'", "lt": "<", "gt": ">"}


def unescape(text: Column) -> Column:
    """Text with its HTML character references (``&amp;``, ``&#38;``, ``&#x26;``) replaced by the characters."""
    def decoded(piece: Column) -> Column:
        number = F.coalesce(F.nullif(F.regexp_extract(piece, "^#[xX]([0-9a-fA-F]{1,6});", 1), F.lit("")),
                            F.conv(F.nullif(F.regexp_extract(piece, "^#([0-9]{1,7});", 1), F.lit("")), 10, 16))
        code = F.conv(number, 16, 10).cast("int")
        exists = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.when(exists, F.decode(F.unhex(F.lpad(number, 8, "0")), "UTF-32"))
        for name, value in NAMED.items():
            char = F.when(piece.startswith(f"{name};"), value).otherwise(char)
        return F.coalesce(F.concat(char, F.regexp_replace(piece, "^[^;]*;", "")), F.concat(F.lit("&"), piece))

    pieces = F.split(text, "&", -1)
    later = F.transform(F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0))), decoded)
    return F.when(F.contains(text, F.lit("&")), F.concat(pieces[0], F.array_join(later, ""))).otherwise(text)


def _target(html: Column, pattern: str, url: Column) -> Column:
    """The address that a link in the page names, made absolute; NULL if there is none or it stays on the page."""
    link = unescape(F.regexp_extract(html, pattern, 1))
    scheme, own = F.regexp_extract(url, "^[^:]*:", 0), path_of(url)
    named = F.regexp_extract(link, "^[^?#]*", 0)
    folder = F.concat(F.regexp_extract(own, "(?s)^(.*)/", 1), F.lit("/"))
    path = F.when(named == "", own).when(named.startswith("/"), _without_dots(named)).otherwise(_without_dots(F.concat(folder, named)))
    relative = F.concat(scheme, F.lit("//"), host_of(url), path, F.substring(link, F.length(named) + 1, F.length(link)))
    return F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(link.startswith("//"), F.concat(scheme, link)) \
        .when(~link.rlike("^(#|$|[A-Za-z][A-Za-z0-9+.-]*:)"), relative)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (url, rule, verdict) for the addresses that a rule fits.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains if the
    path starts with the rule's.  The longest wins; of two equally long ones, "allow" does.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")) \
        .select("url", "path", F.explode(domains).alias("domain"))
    known = rules.select(F.col("host").alias("domain"), F.col("path").alias("prefix"), "verdict")
    fits = asked.join(known, "domain").where(F.expr("startswith(path, prefix)"))
    rule = F.concat("domain", "prefix")
    best = F.max(F.struct(F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allowed"), rule.alias("rule")))
    return fits.groupBy("url").agg(best.alias("best")).select(
        "url", "best.rule", F.when(F.col("best.allowed"), "allow").otherwise("block").alias("verdict"))


def judge_pages(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """Return (id, host, path, rule, verdict, alias_group) for every row of ``pages``.

    ``rule`` is the rule that fits the address itself, or NULL.  ``alias_group`` is the same
    for all addresses of a page.  An address that is NULL or has no "://" has an empty host
    and path, no rule and no aliases, and is allowed; so is every page that no rule reaches.
    """
    shared_folder(pages.sparkSession)
    url, html = F.col(f"`{url_col}`"), F.col(f"`{html_col}`")
    links = F.array(_target(html, CANONICAL, url), _target(html, REFRESH, url))
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), url.alias("url"), links.alias("links")).checkpoint()
    node = F.xxhash64(normal_form(F.col("url")))
    edges = rows.where("url is not null").select(node.alias("a"), F.explode("links").alias("link")) \
        .select("a", F.xxhash64(normal_form(F.col("link"))).alias("b")).where("link is not null")
    aliases = connected_components(edges, "a", "b")
    urls = rows.where("instr(url, '://') > 0").select("url").distinct().withColumn("node", node)
    judged = urls.join(match_rules(urls, rules), "url", "left").join(aliases, "node", "left") \
        .withColumn("alias_group", F.coalesce("component", "node")).drop("component", "node").checkpoint()
    groups = judged.groupBy("alias_group").agg(
        F.max(F.coalesce(F.col("verdict") == "allow", F.lit(False))).alias("allowed"),
        F.max(F.coalesce(F.col("verdict") == "block", F.lit(False))).alias("blocked"),
        F.first(F.hash("alias_group")).alias("_check"))
    passed_on = F.when(F.col("blocked") & ~F.col("allowed"), "block").otherwise("allow")
    final = join_hot(judged, groups, "alias_group", F.hash("alias_group")).select(
        "url", "rule", F.coalesce("verdict", passed_on).alias("verdict"), "alias_group")
    return rows.join(final, "url", "left").select(
        F.col("id").alias(id_col), F.coalesce(host_of(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(path_of(F.col("url")), F.lit("")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"), "alias_group")
