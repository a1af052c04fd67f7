"""Staging: typed clean tables and quarantine tables from the raw layer.

One declarative spec per table drives both halves. A clean table types every
column with the rules in :mod:`mercado.functions.rules` and drops rows whose
required key is blank or does not parse. A quarantine table keeps the raw
columns of rows that need attention (a blank key, or a reference that the
raw parent table does not hold). Clean and quarantine are independent
filters: a row can land in both or in neither.

All of it is narrow (row-local) work plus, for quarantine, one join against
the de-duplicated parent keys, which Spark broadcasts when the parent is
small and sort-merges otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.functions import rules as R


@dataclass(frozen=True)
class ColumnRule:
    raw: str
    clean: str
    rule: str  # int, bigint, num, money, ts, text, first_char


@dataclass(frozen=True)
class TableSpec:
    name: str
    raw_columns: tuple[str, ...]
    columns: tuple[ColumnRule, ...]
    required: tuple[str, ...]
    # Quarantine reference: (raw child column, raw parent table, raw parent column).
    reference: tuple[str, str, str] | None = None
    checks_blank_key: bool = True


def _c(raw: str, clean: str, rule: str) -> ColumnRule:
    return ColumnRule(raw, clean, rule)


SALES = TableSpec(
    "sales",
    ("SalesID", "SalesPersonID", "CustomerID", "ProductID", "Quantity", "Discount",
     "TotalPrice", "SalesDate", "TransactionNumber"),
    (
        _c("SalesID", "sales_id", "bigint"),
        _c("SalesPersonID", "salesperson_id", "int"),
        _c("CustomerID", "customer_id", "int"),
        _c("ProductID", "product_id", "int"),
        _c("Quantity", "quantity", "int"),
        _c("Discount", "discount", "num"),
        _c("TotalPrice", "total_price", "num"),
        _c("SalesDate", "sales_date", "ts"),
        _c("TransactionNumber", "transaction_number", "text"),
    ),
    required=("SalesID", "ProductID", "CustomerID"),
    reference=("ProductID", "raw_products", "ProductID"),
    checks_blank_key=False,
)

PRODUCTS = TableSpec(
    "products",
    ("ProductID", "ProductName", "Price", "CategoryID", "Class", "ModifyDate", "Resistant",
     "IsAllergic", "VitalityDays"),
    (
        _c("ProductID", "product_id", "int"),
        _c("ProductName", "product_name", "text"),
        _c("Price", "price", "money"),
        _c("CategoryID", "category_id", "int"),
        _c("Class", "class", "text"),
        _c("ModifyDate", "modify_date", "ts"),
        _c("Resistant", "resistant", "text"),
        _c("IsAllergic", "is_allergic", "text"),
        _c("VitalityDays", "vitality_days", "int"),
    ),
    required=("ProductID",),
    reference=("CategoryID", "raw_categories", "CategoryID"),
)

CUSTOMERS = TableSpec(
    "customers",
    ("CustomerID", "FirstName", "MiddleInitial", "LastName", "CityID", "Address"),
    (
        _c("CustomerID", "customer_id", "int"),
        _c("FirstName", "first_name", "text"),
        _c("MiddleInitial", "middle_initial", "text"),
        _c("LastName", "last_name", "text"),
        _c("CityID", "city_id", "int"),
        _c("Address", "address", "text"),
    ),
    required=("CustomerID",),
    reference=("CityID", "raw_cities", "CityID"),
)

EMPLOYEES = TableSpec(
    "employees",
    ("EmployeeID", "FirstName", "MiddleInitial", "LastName", "BirthDate", "Gender", "CityID",
     "HireDate"),
    (
        _c("EmployeeID", "employee_id", "int"),
        _c("FirstName", "first_name", "text"),
        _c("MiddleInitial", "middle_initial", "text"),
        _c("LastName", "last_name", "text"),
        _c("BirthDate", "birth_date", "ts"),
        _c("Gender", "gender", "first_char"),
        _c("CityID", "city_id", "int"),
        _c("HireDate", "hire_date", "ts"),
    ),
    required=("EmployeeID",),
    reference=("CityID", "raw_cities", "CityID"),
)

CITIES = TableSpec(
    "cities",
    ("CityID", "CityName", "Zipcode", "CountryID"),
    (
        _c("CityID", "city_id", "int"),
        _c("CityName", "city_name", "text"),
        _c("Zipcode", "zipcode", "int"),
        _c("CountryID", "country_id", "int"),
    ),
    required=("CityID",),
    reference=("CountryID", "raw_countries", "CountryID"),
)

COUNTRIES = TableSpec(
    "countries",
    ("CountryID", "CountryName", "CountryCode"),
    (
        _c("CountryID", "country_id", "int"),
        _c("CountryName", "country_name", "text"),
        _c("CountryCode", "country_code", "text"),
    ),
    required=("CountryID",),
)

CATEGORIES = TableSpec(
    "categories",
    ("CategoryID", "CategoryName"),
    (
        _c("CategoryID", "category_id", "int"),
        _c("CategoryName", "category_name", "text"),
    ),
    required=("CategoryID",),
)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in (SALES, PRODUCTS, CUSTOMERS, EMPLOYEES, CITIES, COUNTRIES, CATEGORIES)
}
# Tables that have a quarantine table, and the parent each one is checked against.
QUARANTINED = ("sales", "products", "customers", "employees", "cities")


def _typed(raw_col: str, rule: str) -> Column:
    if rule == "int":
        return R.int_rule(raw_col, "int")
    if rule == "bigint":
        return R.int_rule(raw_col, "bigint")
    if rule == "num":
        return R.num_rule(raw_col)
    if rule == "money":
        return R.money_rule(raw_col, 12, 2)
    if rule == "ts":
        return R.ts_rule(raw_col)
    if rule == "text":
        return R.text_rule(raw_col)
    if rule == "first_char":
        return R.first_char_rule(raw_col)
    raise ValueError(f"unknown column rule {rule!r}")


def clean_table(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Type every column and keep rows whose required keys parse."""
    typed = raw.select(*[_typed(c.raw, c.rule).alias(c.clean) for c in spec.columns])
    by_raw = {c.raw: c.clean for c in spec.columns}
    keep = None
    for raw_col in spec.required:
        cond = F.col(by_raw[raw_col]).isNotNull()
        keep = cond if keep is None else keep & cond
    return typed.where(keep)


def clean_sales(raw_sales: DataFrame) -> DataFrame:
    return clean_table(raw_sales, SALES)


def clean_products(raw_products: DataFrame) -> DataFrame:
    return clean_table(raw_products, PRODUCTS)


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    return clean_table(raw_customers, CUSTOMERS)


def clean_employees(raw_employees: DataFrame) -> DataFrame:
    return clean_table(raw_employees, EMPLOYEES)


def clean_cities(raw_cities: DataFrame) -> DataFrame:
    return clean_table(raw_cities, CITIES)


def clean_countries(raw_countries: DataFrame) -> DataFrame:
    return clean_table(raw_countries, COUNTRIES)


def clean_categories(raw_categories: DataFrame) -> DataFrame:
    return clean_table(raw_categories, CATEGORIES)


def trim_sales_keys(raw_sales: DataFrame) -> DataFrame:
    """All raw sale columns plus space-trimmed product and customer keys."""
    return raw_sales.withColumns(
        {
            "productid_trimmed": R.trim_spaces("ProductID"),
            "customerid_trimmed": R.trim_spaces("CustomerID"),
        }
    )


def _unmatched_reference(raw: DataFrame, parent: DataFrame, child_col: str, parent_col: str):
    """Left-join each raw row to the distinct parent keys.

    Returns the joined frame and a condition that is true where the trimmed
    child value matches no parent key (compared as exact text, parent
    untrimmed). Parent keys are de-duplicated so no row is repeated.
    """
    marker = "__parent_key"
    keys = parent.select(F.col(parent_col).alias(marker)).where(F.col(marker).isNotNull()).distinct()
    joined = raw.join(keys, R.trim_spaces(raw[child_col]) == keys[marker], "left")
    return joined, F.col(marker).isNull()


def flagged(raw: DataFrame, parent: DataFrame, spec: TableSpec) -> tuple[DataFrame, Column]:
    """``raw`` joined to its parent keys, and the condition that sends a row to quarantine."""
    child_col, _, parent_col = spec.reference
    joined, cond = _unmatched_reference(raw, parent, child_col, parent_col)
    if spec.checks_blank_key:
        cond = R.is_blank(spec.raw_columns[0]) | cond
    if spec is SALES:
        empty_date = R.trim_spaces("SalesDate") == ""
        bad_total = R.trim_spaces("TotalPrice").isNotNull() & ~R.is_unsigned_decimal("TotalPrice")
        cond = cond | F.coalesce(empty_date, F.lit(False)) | F.coalesce(bad_total, F.lit(False))
    return joined, cond


def quarantine(raw: DataFrame, parent: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows with a blank key or a reference the raw parent lacks."""
    joined, cond = flagged(raw, parent, spec)
    return joined.where(cond).select(*[raw[c] for c in raw.columns])


def bad_sales(raw_sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Sales with an unknown product, an empty date, or a malformed total."""
    return quarantine(raw_sales, raw_products, SALES)


QUARANTINE_REASONS = ("unknown_product", "empty_date", "malformed_total", "any")


def quarantine_reasons(raw_sales: DataFrame, raw_products: DataFrame) -> DataFrame:
    """reason, rows: raw sales caught by each quarantine rule, in one pass.

    A row can meet several rules, so the reasons need not add up to
    ``any`` (the size of the sales quarantine table).
    """
    joined, unmatched = _unmatched_reference(raw_sales, raw_products, "ProductID", "ProductID")
    empty_date = F.coalesce(R.trim_spaces("SalesDate") == "", F.lit(False))
    bad_total = F.coalesce(
        R.trim_spaces("TotalPrice").isNotNull() & ~R.is_unsigned_decimal("TotalPrice"), F.lit(False)
    )
    counts = joined.agg(
        F.count_if(unmatched).alias("unknown_product"),
        F.count_if(empty_date).alias("empty_date"),
        F.count_if(bad_total).alias("malformed_total"),
        F.count_if(unmatched | empty_date | bad_total).alias("any"),
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in QUARANTINE_REASONS)
    return counts.selectExpr(f"stack({len(QUARANTINE_REASONS)}, {stack}) as (reason, rows)")


def bad_products(raw_products: DataFrame, raw_categories: DataFrame) -> DataFrame:
    return quarantine(raw_products, raw_categories, PRODUCTS)


def bad_customers(raw_customers: DataFrame, raw_cities: DataFrame) -> DataFrame:
    return quarantine(raw_customers, raw_cities, CUSTOMERS)


def bad_employees(raw_employees: DataFrame, raw_cities: DataFrame) -> DataFrame:
    return quarantine(raw_employees, raw_cities, EMPLOYEES)


def bad_cities(raw_cities: DataFrame, raw_countries: DataFrame) -> DataFrame:
    return quarantine(raw_cities, raw_countries, CITIES)


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven clean tables, keyed ``clean_<name>``, from ``raw_<name>`` frames."""
    return {f"clean_{n}": clean_table(raw[f"raw_{n}"], s) for n, s in SPECS.items()}


def quarantine_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five quarantine tables, keyed ``bad_<name>``."""
    return {
        "bad_sales": bad_sales(raw["raw_sales"], raw["raw_products"]),
        "bad_products": bad_products(raw["raw_products"], raw["raw_categories"]),
        "bad_customers": bad_customers(raw["raw_customers"], raw["raw_cities"]),
        "bad_employees": bad_employees(raw["raw_employees"], raw["raw_cities"]),
        "bad_cities": bad_cities(raw["raw_cities"], raw["raw_countries"]),
    }


def value_fates(raw: DataFrame, parent: DataFrame | None, spec: TableSpec) -> DataFrame:
    """(column, value, fate, reported, row): what staging makes of every value that isn't blank.

    A value is 'kept' if it reaches the clean table, 'emptied' if only its row does, else
    'dropped'. ``reported`` says whether the row is in quarantine, and ``row`` is the raw row.
    """
    rows, reported = flagged(raw, parent, spec) if spec.reference else (raw, F.lit(False))
    rules = {c.raw: c.rule for c in spec.columns}
    # A step of its own, so that the rules run once per row and not for each of its values.
    rows = rows.select(
        reported.alias("reported"), F.struct(*[raw[c] for c in spec.raw_columns]).alias("row"),
        F.array(*[_typed(c, rules[c]).isNotNull() for c in spec.raw_columns]).alias("typed"),
    )
    cells = F.array(*[F.col(f"row.`{c}`") for c in spec.raw_columns])
    values = rows.select("*", F.posexplode(cells).alias("at", "value"))
    reached = F.lit(True)
    for c in spec.required:
        reached = reached & F.get("typed", F.lit(spec.raw_columns.index(c)))
    return values.where(~R.is_blank("value")).select(
        F.get(F.array(*[F.lit(c) for c in spec.raw_columns]), F.col("at")).alias("column"), "value",
        F.when(~reached, "dropped").when(F.get("typed", F.col("at")), "kept").otherwise("emptied").alias("fate"),
        "reported", "row",
    )


def fate_counts(fates: DataFrame, spec: TableSpec) -> DataFrame:
    """column, n_values, kept, emptied, dropped and unreported for every column of ``spec``, also those without values."""
    counts = fates.groupBy("column").agg(
        F.count("*").alias("n_values"), *[F.count_if(F.col("fate") == f).alias(f) for f in ("kept", "emptied", "dropped")],
        F.count_if((F.col("fate") != "kept") & ~F.col("reported")).alias("unreported"),
    )
    columns = fates.sparkSession.createDataFrame([(c,) for c in spec.raw_columns], "column string")
    return columns.join(counts, "column", "left").fillna(0)


def unreported_values(fates: DataFrame) -> DataFrame:
    """(column, value, fate, row) of values that staging loses although their row isn't in quarantine; ``row`` is JSON."""
    lost = fates.where(~F.col("reported") & (F.col("fate") != "kept"))
    return lost.select("column", "value", "fate", F.to_json("row", {"ignoreNullFields": "false"}).alias("row"))
