"""Entity resolution for duplicate leads and accounts."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    left,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    replace,
    sequence,
    substr,
    substring,
    translate,
    trim,
    when,
    xxhash64,
)

from funnelmill.functions.numbers import or_zero
from funnelmill.operators.checkpoints import (
    checkpoint,
    join_by_pointer,
    with_group_totals,
)
from funnelmill.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from funnelmill.session import materialize, shuffle_partitions
from funnelmill.sources import Source, open_crm

MIN_PHONE_DIGITS = 7

# Legal entity suffixes, which are used inconsistently in company names.
LEGAL_FORMS = (
    "ag",
    "bv",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "incorporated",
    "limited",
    "llc",
    "ltd",
    "plc",
)
# Accented Latin letters and their ASCII equivalents.
ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN_LETTERS = "aaaaaaceeeeiiiinoooooouuuuyy"
# In shorter names, an extra or missing letter is more likely a different company than a typo.
MIN_FUZZY_NAME_LENGTH = 8


def duplicate_lead_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group lead ids that are transitively linked by a shared email address or phone number.

    Emails are trimmed and ASCII-lowercased; phones are compared by digits only. Returns one row
    per lead id, where ``group_id`` is the smallest id in its group.
    """
    leads = (
        open_crm(spark, source)
        .read("leads", "lead_id", "email", "phone")
        .where(col("lead_id").isNotNull())
    )
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]+", "")
    # Only emails contain '@', so emails and phones can share a column without collisions.
    match_keys = array(
        when(email.contains("@"), email), when(length(phone) >= MIN_PHONE_DIGITS, phone)
    )
    contacts = leads.select("lead_id", explode(match_keys).alias("contact")).dropna()

    labels = connected_components(
        build_edges_by_shared_value(contacts, "lead_id", "contact")
    )
    groups = with_group_totals(
        labels, "component", count("*").alias("count")
    ).withColumnRenamed("node", "lead_id")
    return (
        leads.select("lead_id")
        .distinct()
        .join(groups, "lead_id", "left")
        .select(
            "lead_id",
            coalesce("component", "lead_id").alias("group_id"),
            coalesce("count", lit(1)).alias("group_size"),
        )
    )


def account_name_matching(
    spark: SparkSession, source: Source, min_fuzzy_length: int = MIN_FUZZY_NAME_LENGTH
) -> DataFrame:
    """Assign each account to a company by fuzzy name matching, so spelling variants can be reported together.

    Names match if, after normalizing case, accents, punctuation, spacing and legal suffixes, they
    differ by at most one typo: a deleted letter or a transposition of adjacent letters. Substitutions
    are excluded because they tend to indicate different companies. Typos are allowed only when
    both names have at least ``min_fuzzy_length`` letters and digits. Matching is transitive, and
    accounts without a name never match.

    ``company_id`` is the company's smallest account id. ``lead_count`` counts the account's
    distinct leads, and ``company_leads`` sums those counts per company.
    """
    crm = open_crm(spark, source)
    accounts = checkpoint(
        crm.spread("accounts").select(
            "account_id", "account_name", _normalised_name_key().alias("name_key")
        )
    )
    # Each name explodes into dozens of typo variants, so repartition even small inputs across all tasks.
    distinct_names = materialize(
        accounts.rows.dropna(subset="name_key")
        .groupBy("name_key")
        .agg(F.min("account_id").alias("node"))
        .repartition(shuffle_partitions(spark), "node")
    )
    # Join typo variants to existing names by hash to avoid pairwise comparisons.
    name_digests = distinct_names.select(
        *_digest("name_key"), col("node").alias("other_node")
    )
    variant_digests = _typo_variant_digests(distinct_names, min_fuzzy_length)
    edges = variant_digests.join(name_digests, ["digest", "check_digest"]).select(
        "node", "other_node"
    )
    companies = distinct_names.join(connected_components(edges), "node", "left")

    lead_counts = (
        crm.read("leads", "account_id", "lead_id")
        .groupBy("account_id")
        .agg(count_distinct("lead_id").alias("leads"))
    )
    matched = (
        join_by_pointer(accounts.rows, accounts.size, companies, "name_key", "left")
        .join(lead_counts, "account_id", "left")
        .select(
            "account_id",
            "account_name",
            or_zero("leads").alias("lead_count"),
            coalesce("component", "node", "account_id").alias("company_id"),
        )
    )
    return with_group_totals(
        matched,
        "company_id",
        trim(min_by("account_name", "account_id")).alias("company_name"),
        count("*").alias("company_accounts"),
        F.sum("lead_count").alias("company_leads"),
    )


def _normalised_name_key() -> Column:
    """Normalize the account name to an alphanumeric match key, or null if nothing remains."""
    folded = translate(lower("account_name"), ACCENTED_LETTERS, PLAIN_LETTERS)
    words = trim(
        regexp_replace(
            replace(folded, lit("&"), lit(" and ")), r"[^\p{L}\p{M}\p{N}]+", " "
        )
    )
    without_legal_form = regexp_replace(
        words, rf"(?: (?:{'|'.join(LEGAL_FORMS)})\b)++$", ""
    )
    return nullif(replace(without_legal_form, lit(" ")), lit(""))


def _typo_variant_digests(names: DataFrame, min_length: int) -> DataFrame:
    """Hash every single-letter deletion and adjacent transposition of each name, keeping only node and digests."""
    name, pos = col("name_key"), col("at")
    prefix = left(name, pos - 1)
    char = substring(name, pos, 1)
    next_char = substring(name, pos + 1, 1)
    deletion = concat(prefix, substr(name, pos + 1))
    transposition = concat(prefix, next_char, char, substr(name, pos + 2))
    # Name keys contain only digits and letters, and every letter sorts after '9'.
    variants = array(
        when(char > "9", deletion),
        when((char > "9") & (next_char > "9"), transposition),
    )
    return (
        names.withColumn("at", explode(sequence(lit(1), length(name))))
        .select("node", explode(variants).alias("slip"))
        .where(length("slip") >= min_length)
        .select("node", *_digest("slip"))
    )


def _digest(column: str) -> list[Column]:
    """Return two hashes (96 bits in total) to shuffle in place of a variable-length name."""
    return [xxhash64(column).alias("digest"), F.hash(column).alias("check_digest")]
