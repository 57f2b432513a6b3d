"""Named analyses over a data folder of Parquet tables.

Each function takes a session and a folder holding ``stock_prices``,
``stock_listings``, ``price_lines``, ``listing_lines`` and
``listing_snapshots`` and returns the analysis as a lazy DataFrame. Queries that store something (jobs,
quarantine tables, reports, the current-version table) write it when called
and return the stored rows. The DataFrame-level functions they call live in
the other ``plans`` modules and can be applied to any input of the same
shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators.staging import new_folder
from stocklens.plans import (
    activity_totals,
    consolidation,
    deliveries,
    estimates,
    jobs,
    listing_history,
    patterns,
    performance,
    periods,
    price_paths,
    price_series,
    quality,
    reports,
    sector_trend,
    shared_trend,
    trend_graph,
)
from stocklens.sources import listing_lines as listing_csv
from stocklens.sources import price_lines as price_csv
from stocklens.sources.sinks import output_root, save_table, write_text
from stocklens.sources.tables import (
    delivery_id,
    read_listing_lines,
    read_listing_snapshots,
    read_price_lines,
    read_stock_listings,
    read_stock_prices,
)
from stocklens.streaming import upsert


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stock_prices(spark, data_dir)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stock_listings(spark, data_dir)


# --- ticker and company performance -------------------------------------------------


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked by whole-percent change over 2008-2018, cut toward zero."""
    return performance.ticker_performance(_prices(spark, data_dir))


def ticker_performance_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers ranked over 2008-2018 with the change rounded down."""
    return performance.ticker_performance(_prices(spark, data_dir), rounding="floor")


def ticker_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and year: date range, endpoint closes, change and totals."""
    return performance.ticker_year_table(_prices(spark, data_dir))


def ticker_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-percent change, close range and mean volume per ticker and year."""
    return performance.ticker_yearly_performance(_prices(spark, data_dir))


def ticker_period_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last date in 2008-2018 per ticker, their closes and row counts."""
    return performance.ticker_period_endpoints(_prices(spark, data_dir))


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies ranked by the mean of their tickers' 2008-2018 changes."""
    return performance.company_performance(_prices(spark, data_dir), _listings(spark, data_dir))


def top_tickers_per_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest yearly changes per sector and year of 2008-2018."""
    return performance.top_tickers_per_group_year(
        _prices(spark, data_dir), _listings(spark, data_dir), "sector"
    )


# --- group yearly trends ------------------------------------------------------------


def sector_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly volume, mean yearly change and mean close per sector, 2008-2018."""
    return sector_trend.sector_yearly_trend(_prices(spark, data_dir), _listings(spark, data_dir))


def industry_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector trend computed per industry."""
    return sector_trend.industry_yearly_trend(_prices(spark, data_dir), _listings(spark, data_dir))


def company_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector trend computed per company name, over all its share classes."""
    return sector_trend.company_yearly_trend(_prices(spark, data_dir), _listings(spark, data_dir))


def exchange_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector trend computed per exchange."""
    return sector_trend.exchange_yearly_trend(_prices(spark, data_dir), _listings(spark, data_dir))


# --- shared trends ------------------------------------------------------------------


def same_trend_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies sharing whole-percent changes in 2016-2018 (cut toward zero)."""
    return shared_trend.same_trend_companies(_prices(spark, data_dir), _listings(spark, data_dir))


def same_trend_companies_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared 2016-2018 trends with company means rounded down."""
    return shared_trend.same_trend_companies(
        _prices(spark, data_dir), _listings(spark, data_dir), rounding="floor"
    )


def same_trend_companies_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared trends counting only tickers usable in every year."""
    return shared_trend.same_trend_companies(
        _prices(spark, data_dir), _listings(spark, data_dir), completeness="ticker"
    )


def same_trend_companies_floor_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared trends per usable ticker, company means rounded down."""
    return shared_trend.same_trend_companies(
        _prices(spark, data_dir), _listings(spark, data_dir), rounding="floor", completeness="ticker"
    )


def same_trend_companies_unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared trends without tickers listed under two different names."""
    return shared_trend.same_trend_companies(
        _prices(spark, data_dir), _listings(spark, data_dir), unambiguous=True
    )


def same_trend_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers sharing whole-percent changes in 2016-2018, without listings."""
    return shared_trend.same_trend_tickers(_prices(spark, data_dir))


def same_trend_companies_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-trend company groups for each three-year window 2004-2006 .. 2016-2018."""
    return shared_trend.same_trend_companies_rolling(
        _prices(spark, data_dir), _listings(spark, data_dir)
    )


def company_annual_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean yearly change of each company's tickers, as a whole percent."""
    return shared_trend.company_annual_change(_prices(spark, data_dir), _listings(spark, data_dir))


def company_trends_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's whole-percent changes of 2016, 2017 and 2018 in one row."""
    return shared_trend.company_trends_side_by_side(_prices(spark, data_dir), _listings(spark, data_dir), shared_trend.TREND_YEARS)


# --- versions, repeats and listing gaps ---------------------------------------------


def current_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest recorded version of each ticker and date, with its version count.

    The feed is upserted by ticker and date into a stored table, partitioned
    by month: first the rows recorded before 2015, then the later ones. The
    table belongs to the files it was made from, so a second call over the
    same files finds both batches done and reads what is there.
    """
    prices = _prices(spark, data_dir)
    root = f"{output_root(spark)}/current_daily_quotes/{delivery_id(prices)}"
    later = prices["recorded_at"] >= "2015-01-01"
    for batch_id, batch in enumerate([prices.filter(~later), prices.filter(later)]):
        upsert.upsert_batch(batch, batch_id, f"{root}/target", f"{root}/staging")
    return upsert.read_current_quotes(spark, f"{root}/target")


def ticker_performance_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker ranking over 2008-2018 on current versions only."""
    return quality.ticker_performance_current(_prices(spark, data_dir))


def sector_yearly_trend_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector yearly trend over 2008-2018 on current versions only."""
    return quality.sector_yearly_trend_current(_prices(spark, data_dir), _listings(spark, data_dir))


def duplicate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticker-dates delivered more than once and how their versions differ."""
    return quality.duplicate_quotes(_prices(spark, data_dir))


def late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows recorded five or more days after their trading date."""
    return quality.late_quotes(_prices(spark, data_dir))


def quote_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows unfit for strict analyses, with the first reason.

    Clean and quarantined rows are stored as tables ``stock_prices_clean``
    and ``stock_prices_quarantine``; the quarantine table is returned.
    """
    quality.write_quote_split(_prices(spark, data_dir), "stock_prices_clean", "stock_prices_quarantine")
    return spark.table("stock_prices_quarantine")


def unlisted_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers that trade without a listing, with row count and date range."""
    return quality.unlisted_tickers(_prices(spark, data_dir), _listings(spark, data_dir))


def listings_without_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed tickers that never appear in the price feed."""
    return quality.listings_without_prices(_prices(spark, data_dir), _listings(spark, data_dir))


def ambiguous_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers listed under more than one distinct company name."""
    return quality.ambiguous_listings(_listings(spark, data_dir))


def near_duplicate_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names equal up to case, blanks and Unicode normalization."""
    return quality.near_duplicate_company_names(_listings(spark, data_dir))


# --- delivered files ----------------------------------------------------------------


def read_prices_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of price lines whose close, volume and date are valid."""
    return price_csv.read_prices(read_price_lines(spark, data_dir), "required")


def read_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of price lines where every field is present and valid."""
    return price_csv.read_prices(read_price_lines(spark, data_dir), "strict")


def read_prices_nullable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty data line, unparsable values as NULL."""
    return price_csv.read_prices(read_price_lines(spark, data_dir), "nullable")


def read_prices_fail_fast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Required validation that stops the job at the first invalid line."""
    return price_csv.read_prices(read_price_lines(spark, data_dir), "fail")


def price_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines rejected by required validation, stored as table ``price_line_quarantine``."""
    rejected = price_csv.rejected_price_lines(read_price_lines(spark, data_dir))
    return save_table(rejected, "price_line_quarantine", fmt="parquet")


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines parsed as quoted CSV, kept when they have five fields."""
    return listing_csv.read_listings(read_listing_lines(spark, data_dir))


def listing_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines the reader rejects, stored as table ``listing_line_quarantine``."""
    rejected = listing_csv.rejected_listing_lines(read_listing_lines(spark, data_dir))
    return save_table(rejected, "listing_line_quarantine", fmt="parquet")


def price_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price file: lines, headers, valid, strict and rejected lines, date range."""
    return deliveries.price_file_quality(read_price_lines(spark, data_dir))


def resent_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price files whose content repeats an earlier delivery."""
    return deliveries.resent_price_files(read_price_lines(spark, data_dir))


# --- jobs that store their result ---------------------------------------------------


def ticker_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking from delivered price lines, stored as table ``ticker_performance_job``."""
    return jobs.ticker_performance_job(read_price_lines(spark, data_dir), "ticker_performance_job")


def ticker_performance_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking from strictly validated price lines, stored as a table."""
    return jobs.ticker_performance_job(
        read_price_lines(spark, data_dir), "ticker_performance_strict_job", validation="strict"
    )


def ticker_performance_floor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking from delivered price lines with the change rounded down, stored."""
    return jobs.ticker_performance_job(
        read_price_lines(spark, data_dir), "ticker_performance_floor_job", rounding="floor"
    )


def sector_yearly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector yearly trend from delivered price and listing lines, stored."""
    return jobs.sector_yearly_trend_job(
        read_price_lines(spark, data_dir), read_listing_lines(spark, data_dir), "sector_yearly_trend_job"
    )


def same_trend_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-trend groups from delivered lines, stored with names joined by '--'."""
    return jobs.same_trend_companies_job(
        read_price_lines(spark, data_dir), read_listing_lines(spark, data_dir), "same_trend_companies_job"
    )


def same_trend_companies_strict_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-trend groups under strict rows, unambiguous listings and per-ticker years."""
    return jobs.same_trend_companies_job(
        read_price_lines(spark, data_dir),
        read_listing_lines(spark, data_dir),
        "same_trend_companies_strict_job",
        strict=True,
    )


def load_price_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalog table ``stock_prices_loaded`` from delivered price lines."""
    return jobs.load_price_table(read_price_lines(spark, data_dir), "stock_prices_loaded")


def load_listing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-column catalog table ``stock_listings_loaded`` from delivered listing lines."""
    return jobs.load_listing_table(read_listing_lines(spark, data_dir), "stock_listings_loaded")


# --- text reports -------------------------------------------------------------------


def _report_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/reports/{name}"


def ticker_performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking as numbered CSV lines, written under the warehouse's reports folder."""
    ranking = performance.ticker_performance(_prices(spark, data_dir))
    return reports.write_ticker_report(ranking, _report_path(spark, "ticker_performance_report"))


def ticker_performance_report_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking as numbered ``ticker<TAB>values`` lines written as one file."""
    lines = reports.ticker_keyed_lines(performance.ticker_performance(_prices(spark, data_dir)))
    write_text(lines.orderBy("line_no"), _report_path(spark, "ticker_performance_report_keyed"), True)
    return lines


def reload_ticker_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking report, then read it back into typed rows."""
    path = _report_path(spark, "reload_ticker_report")
    reports.write_ticker_report(performance.ticker_performance(_prices(spark, data_dir)), path)
    return reports.read_ticker_report(spark, path)


def sector_trend_report_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sector trend as key-tab-value lines."""
    trend = sector_trend.sector_yearly_trend(_prices(spark, data_dir), _listings(spark, data_dir))
    return reports.write_lines(
        reports.sector_trend_keyed_lines(trend), _report_path(spark, "sector_trend_report_keyed")
    )


def _trend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_trend.same_trend_companies(_prices(spark, data_dir), _listings(spark, data_dir))


def trend_groups_report_hive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-trend groups as ``A--B,x,y,z`` lines."""
    lines = reports.trend_groups_dashed_lines(_trend_groups(spark, data_dir))
    return reports.write_lines(lines, _report_path(spark, "trend_groups_report_hive"))


def trend_groups_report_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-trend groups as ``{A, B}<TAB>2016: x, ...`` lines in one file."""
    lines = reports.trend_groups_keyed_lines(_trend_groups(spark, data_dir))
    return reports.write_lines(lines, _report_path(spark, "trend_groups_report_keyed"), single_file=True)


def trend_groups_report_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-trend groups as flat ``A,B,x,y,z`` lines."""
    lines = reports.trend_groups_flat_lines(_trend_groups(spark, data_dir))
    return reports.write_lines(lines, _report_path(spark, "trend_groups_report_flat"))


# --- approximate answers ------------------------------------------------------------


def approx_distinct_tickers_by_sector_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tickers trading per sector and year of 2008-2018."""
    return estimates.approx_distinct_tickers(_prices(spark, data_dir), _listings(spark, data_dir))


def approx_sector_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated quartiles of tickers' yearly changes per sector and year."""
    return estimates.approx_change_quartiles(_prices(spark, data_dir), _listings(spark, data_dir))


def approx_ticker_median_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median daily volume per ticker over 2008-2018."""
    return estimates.approx_median_volume(_prices(spark, data_dir))


# --- trend neighbourhoods -----------------------------------------------------------


def trend_neighbour_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies chained by 2016-2018 trends differing by at most one point a year."""
    return trend_graph.trend_neighbour_components(_prices(spark, data_dir), _listings(spark, data_dir))


def trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of companies by their 2016-2018 whole-percent trends."""
    return trend_graph.trend_clusters(_prices(spark, data_dir), _listings(spark, data_dir))


# --- any period, price paths and patterns -------------------------------------------

#: The fall after the 2008 bank failure, the recovery, and half a year at the end of the feed.
COMPARED_PERIODS = (("2008-09-15", "2009-03-09"), ("2009-01-02", "2014-06-30"), ("2018-12-24", "2019-12-31"))


def ticker_performance_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker ranking for each of ``COMPARED_PERIODS``."""
    return periods.performance_in_periods(_prices(spark, data_dir), COMPARED_PERIODS)


def common_period_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's change between the first and last market day of each year."""
    prices = _prices(spark, data_dir)
    return periods.common_period_returns(prices, periods.market_years(prices))


def ticker_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's deepest fall in 2008-2018 and its recovery."""
    return price_paths.ticker_drawdowns(_prices(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a ticker's 50-day mean close crossed its 200-day mean."""
    return price_paths.moving_average_crossovers(_prices(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of market days on which a ticker is missing from the feed."""
    return price_paths.quote_gaps(_prices(spark, data_dir))


def sector_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A daily price index per sector for 2008-2018, starting from 100."""
    return price_paths.sector_daily_index(_prices(spark, data_dir), _listings(spark, data_dir))


def yearly_momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each year's best tenth of tickers did in the next year, 2009-2018."""
    return patterns.yearly_momentum_backtest(_prices(spark, data_dir))


def company_trend_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years in which a company moved against both neighbouring years."""
    return patterns.company_trend_reversals(_prices(spark, data_dir), _listings(spark, data_dir))


def closest_sector_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five tickers of its sector that moved most closely with each ticker in 2008-2018."""
    return patterns.closest_sector_peers(_prices(spark, data_dir), _listings(spark, data_dir))


# --- several sources ----------------------------------------------------------------


def sector_yearly_trend_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector yearly trend from strictly validated price lines, stored as a table."""
    return jobs.sector_yearly_trend_job(
        read_price_lines(spark, data_dir), read_listing_lines(spark, data_dir), "sector_yearly_trend_strict", validation="strict"
    )


def consolidated_price_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price files and the typed feed merged into table ``consolidated_price_history``."""
    history = consolidation.consolidated_price_history(read_price_lines(spark, data_dir), _prices(spark, data_dir))
    return save_table(history, "consolidated_price_history", fmt="parquet")


def resolve_company_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The company of every ticker in the typed and the delivered listings."""
    delivered = listing_csv.read_listings(read_listing_lines(spark, data_dir)).select("ticker", "name")
    return consolidation.company_identities(_listings(spark, data_dir).select("ticker", "name").unionByName(delivered))


# --- listings over time, and what later rows changed ---------------------------------


def listing_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of every ticker's names, exchanges and sectors, stored as table ``listing_history``."""
    return save_table(listing_history.listing_periods(read_listing_snapshots(spark, data_dir)), "listing_history", fmt="parquet")


def quotes_as_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote with the company name and sector its ticker had on that day."""
    return listing_history.quotes_as_listed(_prices(spark, data_dir), read_listing_snapshots(spark, data_dir))


def survivorship_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market's mean change in each year of 2008-2018, with and without tickers that vanished since."""
    return listing_history.survivorship_bias(_prices(spark, data_dir), read_listing_snapshots(spark, data_dir))


def restated_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ticker changes that late or corrected quotes altered after publication."""
    return quality.restated_yearly_changes(_prices(spark, data_dir))


def trading_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly trading totals at four levels, stored from the rows recorded before 2015 and extended by the later ones."""
    prices, root = _prices(spark, data_dir), new_folder(spark, "trading-activity")
    later = prices["recorded_at"] >= "2015-01-01"
    for version, batch in enumerate([prices.filter(~later), prices.filter(later)]):
        activity_totals.extend_activity(batch, root, version)
    return activity_totals.activity_totals(activity_totals.stored_activity(spark, root), _listings(spark, data_dir))


# --- series of closes ------------------------------------------------------------------


def bull_bear_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ticker's bull and bear phases, which turn after a move of 20 %."""
    return price_series.bull_bear_phases(_prices(spark, data_dir))


def similar_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 tickers that once ran most like the index trust's last 60 quotes of 2018."""
    return price_series.similar_price_paths(_prices(spark, data_dir), "VTX", "2018-12-31")


def ticker_market_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, market beta and worst month of every ticker over 2008-2018."""
    return patterns.ticker_market_risk(_prices(spark, data_dir))
