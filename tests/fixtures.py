"""Small hand-made inputs with known answers.

All tickers, companies and prices here are made up for the tests. The rows
exercise period ends, share classes of one company, missing years, -12.5
(truncated vs floored), +-0.39, sector ``N/A``, a ticker without listing and
a listing without prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens import schemas
from stocklens.sources.listing_lines import read_listings
from stocklens.sources.price_lines import read_prices

PRICES_CSV = """ticker,open,close,adj_close,low,high,volume,date
AAA,2,1,0.5,0.5,3,9000,2007-12-31
AAA,9,8,4,7,10,100,2008-01-01
AAA,17,16,8,15,18,200,2016-01-04
AAA,21,20,10,19,22,300,2016-12-30
AAA,21,20,10,19,22,400,2017-01-03
AAA,31,30,15,29,32,500,2017-12-29
AAA,33,32,16,31,34,600,2018-01-02
AAA,29,28,14,27,30,700,2018-12-31
AAA,998,999,499,997,1000,9000,2019-01-01
BBA,13,12,6,11,14,10,2018-12-28
BBA,9,8,4,7,10,10,2016-01-04
BBA,19,18,9,17,20,10,2017-12-29
BBA,13,12,6,11,14,10,2016-12-30
BBA,17,16,8,15,18,10,2018-01-02
BBA,13,12,6,11,14,10,2017-01-03
BBB,41,40,20,39,42,50,2016-06-15
BBB,41,40,20,39,42,50,2017-01-03
BBB,61,60,30,59,62,50,2017-12-29
BBB,65,64,32,63,66,50,2018-01-02
CCA,5,4,2,3,6,1000,2016-01-04
CCA,6,5,2.5,4,7,1000,2016-12-30
CCA,7,6,3,5,8,2000,2017-01-03
CCA,10,9,4.5,8,11,2000,2017-12-29
CCB,9,8,4,7,10,30,2018-01-02
CCB,8,7,3.5,6,9,31,2018-12-28
DDD,257,256,128,255,258,1,2016-01-04
DDD,256,255,127.5,254,257,1,2016-12-30
DDD,256,255,127.5,254,257,1,2017-06-15
DDD,256,255,127.5,254,257,1,2018-06-15
EEE,257,256,128,255,258,1,2016-01-04
EEE,258,257,128.5,256,259,2,2016-12-30
EEE,258,257,128.5,256,259,2,2017-06-15
EEE,258,257,128.5,256,259,3,2018-06-15
ORF,11,10,5,9,12,5,2018-01-02
ORF,6,5,2.5,4,7,5,2018-12-28
"""

LISTINGS_CSV = """ticker,exchange,name,sector,industry
AAA,NYSE,Alpha Inc,TECH,SOFTWARE
BBA,NASDAQ,"Beta, Ltd",TECH,"CHIPS, BOARDS"
BBB,NASDAQ,"Beta, Ltd",TECH,"CHIPS, BOARDS"
CCA,NYSE,Gamma Co,FINANCE,BANKS
CCB,NYSE,Gamma Co,FINANCE,BANKS
DDD,NYSE,Delta Fund,N/A,N/A
EEE,NYSE,Epsilon Fund,N/A,N/A
NOP,NYSE,No Prices Corp,ENERGY,OIL
"""

LINE_SCHEMA = "file_name string, line_no bigint, line string"


def lines_frame(spark: SparkSession, text: str, file_name: str = "test.csv") -> DataFrame:
    rows = [(file_name, i + 1, line) for i, line in enumerate(text.split("\n")) if line != ""]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def golden_prices(spark: SparkSession) -> DataFrame:
    return read_prices(lines_frame(spark, PRICES_CSV), "required").drop("file_name", "line_no")


def golden_listings(spark: SparkSession) -> DataFrame:
    return read_listings(lines_frame(spark, LISTINGS_CSV)).drop("file_name", "line_no")


PRICE_SCHEMA = schemas.QUOTES
