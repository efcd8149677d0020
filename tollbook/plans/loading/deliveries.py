"""Split delivered CSV files into records for the loader to validate."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.errors import StorageError
from tollbook.functions.columns import with_columns, aliased_columns, union_all
from tollbook.functions.csv_text import has_valid_quotes
from tollbook.model.schemas import INPUT_SCHEMAS, MODEL_SCHEMAS
from tollbook.operators.sequences import (
    Sequences,
    running_max,
    running_min,
    running_sum,
)
from tollbook.sources.files import Folder
from tollbook.sources.scratch import materialize


def read_delivery(spark: SparkSession, path: str, delivery_no: int) -> DataFrame:
    """Read a delivery's ten `<table>.csv` files or directories as `csv_records`.

    A line starts a record if an even number of quotes precedes it in its file. Unlike Spark's
    multiline reader, this allows a large file to be split across tasks. `record_no` is the record's
    first line number. A record may span any number of lines, but they are joined only if its
    quoting is valid, so a stray quote yields one malformed line instead of consuming the rest of
    the file.
    """
    delivery_dir = Folder(spark, path)
    missing = [
        f"{table}.csv"
        for table in MODEL_SCHEMAS
        if not delivery_dir.has(f"{table}.csv")
    ]
    if missing:
        raise StorageError(f"{path} lacks {', '.join(missing)}")

    lines = union_all(
        spark.read.text(f"{path}/{table}.csv", lineSep="\n").selectExpr(
            f"'{table}' AS target_table",
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS place_in_split",
            "value AS line",
        )
        for table in MODEL_SCHEMAS
    )
    text_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    records = (
        _number_records(materialize(lines, "lines"))
        .groupBy("target_table", "file_name", "record_no")
        .agg(*aliased_columns(record_text=rf"regexp_replace({text_expr}, r'\r\z', '')"))
    )
    records_with_ids = with_columns(
        records, record_id="monotonically_increasing_id()", delivery_no=str(delivery_no)
    )
    return materialize(
        records_with_ids.select(*INPUT_SCHEMAS["csv_records"]), "records"
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Add `line_no` and `record_no`, the line number at which the enclosing record starts."""
    line_no = "lines_before + 1"
    quote_count = """octet_length(line) - octet_length(replace(line, '"'))"""
    is_well_formed = has_valid_quotes("line", in_quotes="quotes_before % 2 = 1")
    start_line_no = f"IF(quotes_before % 2 = 0, {line_no}, NULL)"
    end_line_no = f"IF((quotes_before + {quote_count}) % 2 = 0, {line_no}, NULL)"
    malformed_line_no = f"IF({quote_count} = 0 OR {is_well_formed}, NULL, {line_no})"
    with_boundaries = with_columns(
        Sequences.of(lines, ["file_name"], ["split_start", "place_in_split"])
        .preceding(
            lines_before=running_sum("1"), quotes_before=running_sum(quote_count)
        )
        .preceding(
            start=running_max(start_line_no), last_fault=running_max(malformed_line_no)
        )
        .following(
            stop=running_min(end_line_no), next_fault=running_min(malformed_line_no)
        )
        .rows(),
        line_no=line_no,
        start=f"coalesce({start_line_no}, start)",
        stop=f"coalesce({end_line_no}, stop)",
        next_fault=f"coalesce({malformed_line_no}, next_fault)",
    )
    is_malformed_record = "stop IS NULL OR last_fault >= start OR next_fault <= stop"
    return with_columns(
        with_boundaries, record_no=f"IF({is_malformed_record}, line_no, start)"
    )
