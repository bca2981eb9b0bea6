"""Declared schemas of the raw feeds (types after casting), as DDL text.

``schema(name)`` parses one into a ``StructType`` (needs an active session).
"""

from pyspark.sql import types as T

BASKETS = (
    "purch_hdr_id bigint, mbrshp_sid bigint, site_nbr int, purch_dt date, sales_channel_id string, "
    "tot_sales_amt double, tax_amt double, purchase_tm string, feed_dt date"
)

BASKET_LINES = (
    "purch_hdr_id bigint, purch_dtl_id int, purch_dt date, gtin_cd string, article_nbr string, mc_cd string, "
    "extended_prc_amt double, extended_unit_prc_amt double, sales_qty double, sales_uom string, "
    "qty_in_units int, normal_prc_amt double, normal_unit_prc_amt double, reduction_amt double, "
    "scanned_vs_keyed_ind string, discount_type_cd string, discount_purch_dtl_id int, voided_flag string, "
    "voided_purch_dtl_id string, rsn_cd string, sales_ctgry_cd string, return_ind string, rebate_ind string, "
    "offer_id string, feed_dt date"
)

PAYMENTS = (
    "purch_hdr_id bigint, purch_pymt_seq_id int, mbrshp_sid bigint, tender_type_cd string, cpn_nbr string, "
    "pymt_scanned_or_keyed_ind string, sales_pymt_amt decimal(9,2), tender_id string"
)

AWARDS = (
    "mbrshp_sid bigint, awrd_cert_nbr string, awrd_cert_amt double, awrd_cert_issue_dt date, awrd_cert_exp_dt date, "
    "awrd_cert_rdmptn_cd string, awrd_rdmptn_dt date, awrd_promo_id string"
)

#: Card number, send date and counts of the email feed; it has more columns of the same kinds.
EMAIL_EVENTS = "mbrshp_nbr string, mail_id string, first_send_dt date, total_send int, total_open int, total_click int"

COUPON_CLIPS = "usercode string, loyalty_nbr string, event_ts timestamp_ntz, eventtype string, offercode string"

MEMBER_HISTORY = (
    "mbrshp_hist_sid bigint, mbrshp_sid bigint, eff_dt date, exp_dt date, mbrshp_stat_cd string, "
    "mbrshp_exp_dt date, mbrshp_rnwl_dt date, mbrshp_fee_inc double, rwds_mbr_ind string, "
    "rwds_mbr_enr_dt date, club_of_frequency int, team_mbr_ind string"
)

CONFORMED_BASKETS = (
    "purch_hdr_id bigint, mbrshp_sid bigint, site_nbr int, purch_dt date, sales_channel_id string, "
    "tot_sales_amt double, tax_amt double, purchase_tm string, week_end date"
)


def schema(ddl: str) -> T.StructType:
    """Parse a DDL column list."""
    return T.StructType.fromDDL(ddl)
