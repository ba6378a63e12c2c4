"""The declared schemas of the warehouse tables."""

from brokerlake.functions.calendar import YEAR_MONTH_EXPR
from brokerlake.sources.feeds import LOAD_FEEDS
from brokerlake.sources.store import Table

APPROVED_EMAIL_PROVIDERS = Table("approved_email_providers", "provider string")
STOCK_SPOTS = Table(
    "stock_spots",
    "stockspot_id bigint, stock_id bigint, date date, value decimal(12,4)",
    YEAR_MONTH_EXPR,
)
EXCHANGE_RATES = Table(
    "exchange_rates",
    "exrate_id bigint, date date, s_to_d decimal(12,4), e_to_d decimal(12,4)",
)
DIM_STATE = Table(
    "dim_state", "state_id bigint, state_name string, cur string, phone_code string"
)
DIM_INVESTOR = Table(
    "dim_investor",
    "inv_id bigint, first_name string, last_name string, email string, state_id bigint, phone string, "
    "annual_salary bigint, curr_status string",
)
DIM_BROKER = Table(
    "dim_broker", "broker_id bigint, first_name string, last_name string, bdate date"
)
DIM_SALES_TEAM = Table("dim_sales_team", "team_id bigint")
FACT_BROKER_IN_TEAM = Table("fact_broker_in_team", "team_id bigint, broker_id bigint")
DIM_STOCK = Table("dim_stock", "stock_id bigint, stock_name string, stock_type string")
DIM_CALL = Table(
    "dim_call",
    "call_id bigint, date date, call_status string, cost decimal(20,4), comments string",
    YEAR_MONTH_EXPR,
)
FACT_CALL = Table(
    "fact_call", "call_id bigint, inv_id bigint, broker_id bigint, stock_id bigint"
)

STAR_SCHEMA = (
    APPROVED_EMAIL_PROVIDERS,
    STOCK_SPOTS,
    EXCHANGE_RATES,
    DIM_STATE,
    DIM_INVESTOR,
    DIM_BROKER,
    DIM_SALES_TEAM,
    FACT_BROKER_IN_TEAM,
    DIM_STOCK,
    DIM_CALL,
    FACT_CALL,
)

# Denormalized `dim_call` and `fact_call`, plus each call's source and cost inputs. Both tables are projected from
# it, so the log is resolved only once. Marts read it to avoid a shuffle join between the two largest tables.
# `file_name` is null for the main log; `seq_no` is the call's position in its source.
CALL_LEDGER = Table(
    "call_ledger",
    "call_id bigint, file_name string, seq_no bigint, date date, call_status string, cost decimal(20,4), "
    "comments string, inv_id bigint, broker_id bigint, stock_id bigint, unit string, amount decimal(18,4), "
    "price decimal(12,4)",
    YEAR_MONTH_EXPR,
)

# Rejected calls in their raw form. Quarantine is enabled for a warehouse if this table exists.
QUARANTINED_CALLS = Table(
    "quarantined_calls",
    f"call_id bigint, file_name string, {LOAD_FEEDS['raw_calls']}, reason string",
)
