"""SQL reference model that computes the expected warehouse state after changes by redefining the affected tables."""

from pathlib import Path

import pyarrow as pa

from brokerlake.statements import build_standalone_sql, find_statement_files
from tests.comparing import connect_duckdb

# Maps each mart to its subject, month, date, amount and rank columns.
MART_COLUMNS = {
    "mart_new_investors": "inv_id, NULL, NULL, annual_salary, NULL",
    "mart_broker_sales_per_month": "broker_id, month, NULL, revenue, d_rank_num",
    "mart_broker_ranking": "broker_id, NULL, NULL, revenue, d_rank_num",
    "mart_team_sales_per_day": "team_id, NULL, date, revenue, d_rank_num",
    "mart_team_sales_per_month": "team_id, month, NULL, revenue, d_rank_num",
    "mart_team_ranking": "team_id, NULL, NULL, revenue, d_rank_num",
    "mart_broker_salaries": "broker_id, month, NULL, salary, NULL",
    "mart_monthly_revenues": "NULL, month, NULL, revenue, NULL",
    "mart_monthly_gross_profits": "NULL, month, NULL, profit, NULL",
}
AMOUNT_SQL = "try_cast(regexp_extract(entry, '^ *-?([0-9]{{1,14}}([.][0-9]{{1,4}})?)[$]? *$', 1) AS DECIMAL(26, 4))"


class ReferenceWarehouse:
    """Runs the SQL statements in DuckDB over a feed directory, with changes applied.

    In queries, `{name}` expands to the statement of that name as a subquery.
    """

    def __init__(self, feed_dir: str, overrides_dir: Path) -> None:
        self._connection = connect_duckdb(feed_dir)
        self._restated = overrides_dir
        overrides_dir.mkdir()
        self._run(
            "CREATE TABLE calls AS SELECT d.*, inv_id, broker_id, stock_id, value AS entry, false AS quarantined "
            "FROM {dim_call} AS d JOIN {fact_call} USING (call_id) JOIN {surrogate_keys} USING (call_id) "
            "JOIN raw_calls USING (seq_no)"
        )
        self._restate(
            "dim_call",
            "SELECT call_id, date, call_status, cost, comments FROM calls WHERE NOT quarantined",
        )
        self._restate(
            "fact_call",
            "SELECT call_id, inv_id, broker_id, stock_id FROM calls WHERE NOT quarantined",
        )

    def __getitem__(self, statement: str) -> str:
        return f"({build_standalone_sql(statement, self._restated)})"

    def query(self, sql: str) -> pa.Table:
        return pa.table(self._connection.sql(sql.format_map(self)))

    def mart_rows(self) -> pa.Table:
        selects = (
            f"SELECT '{name}', {columns} FROM {{{name}}}"
            for name, columns in MART_COLUMNS.items()
        )
        union_sql = " UNION ALL ".join(selects)
        return self.query(
            f"FROM ({union_sql}) AS marts (mart_name, subject_id, month, date, amount, d_rank_num)"
        )

    def quarantine(self) -> None:
        self._run(
            "UPDATE calls SET quarantined = true WHERE inv_id NOT IN (SELECT inv_id FROM {dim_investor}) "
            "OR broker_id NOT IN (SELECT num FROM raw_brokers) OR stock_id NOT IN (SELECT num FROM raw_stocks) "
            f"OR (entry IS NOT NULL AND {AMOUNT_SQL} IS NULL)"
        )

    def append_investors(self, rejection_key: str = "batch_id") -> None:
        self._replace(
            "dim_investor",
            "FROM {dim_investor} UNION ALL "
            "SELECT (SELECT coalesce(max(inv_id), 2000) FROM {dim_investor}) "
            "+ row_number() OVER (ORDER BY request_id), "
            "first_name, last_name, email, (SELECT min(state_id) FROM {dim_state} "
            "WHERE lower(rtrim(state_name, ' ')) = lower(rtrim(state, ' '))), phone, annual_salary, 'new' "
            f"FROM (SELECT DISTINCT * FROM investor_inserts) WHERE {rejection_key} NOT IN (SELECT {rejection_key} FROM investor_inserts "
            "SEMI JOIN (FROM {check_email_provider} UNION BY NAME FROM {check_phone_code}) USING (request_id))",
        )

    def append_call_files(self) -> None:
        self._run(
            "INSERT INTO calls BY NAME SELECT new.* EXCLUDE (line_id), value AS entry, false AS quarantined "
            "FROM {incremental_call_load} AS new JOIN {ingest_call_files} USING (line_id)"
        )

    def correct_prices(self) -> None:
        self._replace(
            "load_stock_spots",
            "SELECT * EXCLUDE (action) FROM {merge_price_corrections}",
        )
        price_sql = "(SELECT value FROM {load_stock_spots} AS s WHERE s.stock_id = calls.stock_id AND s.date = calls.date)"
        cost_sql = f"try_cast(round({AMOUNT_SQL} * {price_sql}, 4) AS DECIMAL(20, 4))"
        self._run(f"UPDATE calls SET cost = {cost_sql} WHERE entry NOT LIKE '%$%'")

    def delete_staff(self) -> None:
        self._run(
            "CREATE TABLE deleted AS FROM {cascade_delete} WHERE outcome = 'deleted'"
        )
        join_keys = {
            "dim_sales_team": "team_id",
            "dim_broker": "broker_id",
            "fact_broker_in_team": "broker_id",
        }
        for table, key in join_keys.items():
            deleted_sql = f"(FROM deleted WHERE table_name = '{table}')"
            self._replace(
                table,
                f"FROM ({build_standalone_sql(table)}) ANTI JOIN {deleted_sql} USING ({key})",
            )

    def _run(self, sql: str) -> None:
        self._connection.execute(sql.format_map(self))

    def _replace(self, statement: str, sql: str) -> None:
        self._run(f"CREATE TABLE changed_{statement} AS {sql}")
        self._restate(statement, f"FROM changed_{statement}")

    def _restate(self, statement: str, sql: str) -> None:
        first_line = find_statement_files()[statement].read_text().partition("\n")[0]
        (self._restated / f"{statement}.sql").write_text(
            f"{first_line if first_line.startswith('--') else ''}\n{sql}"
        )
