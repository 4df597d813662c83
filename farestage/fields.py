"""Schema and column names of the ticket export."""

from pyspark.sql.types import StringType, StructField, StructType

# Every field of the export with its declared type, in the order of the CSV header.
DECLARED_TYPES = {
    "etd_final_depot_name": "string",
    "etd_waybill_no": "integer",
    "etd_etm_no": "integer",
    "etd_cond_no": "string",
    "etd_drvr_no": "string",
    "etd_bus_no": "string",
    "etd_trip_no": "integer",
    "etd_route_no": "integer",
    "etd_ticket_no": "integer",
    "etd_adult": "integer",
    "etd_child": "integer",
    "etd_lugg": "integer",
    "etd_other": "integer",
    "etd_ticket_time": "time",
    "etd_ticket_date": "date",
    "etd_amount": "number",
    "etd_doc_no": "string",
    "etd_last_upd_date": "date",
    "etd_rfid_slno": "integer",
    "etd_rfid_cardno": "integer",
    "etd_rfid_bal_amt": "number",
    "etd_gender": "integer",
    "etd_age": "integer",
    "etd_cash_or_card": "integer",
    "etd_schd_no": "integer",
    "etd_schd_name": "string",
    "etd_bus_type_name": "string",
    "etd_route_name": "string",
    "etd_route_no_ucode": "string",
    "etd_from_stage_name": "string",
    "etd_to_stage_name": "string",
    "etd_from_stage_ucode": "integer",
    "etd_to_stage_ucode": "integer",
    "etd_kms": "number",
    "etd_trip_direction": "string",
    "etd_ticket_name": "string",
    "etd_route_kms": "integer",
}

ALL = tuple(DECLARED_TYPES)
HEADER = ",".join(ALL)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in ALL])

DEPOT = "etd_final_depot_name"
WAYBILL_NO = "etd_waybill_no"
MACHINE_NO = "etd_etm_no"
CONDUCTOR = "etd_cond_no"
BUS_NO = "etd_bus_no"
TRIP_NO = "etd_trip_no"
TICKET_NO = "etd_ticket_no"
ADULTS = "etd_adult"
CHILDREN = "etd_child"
LUGGAGE = "etd_lugg"
TIME = "etd_ticket_time"
DATE = "etd_ticket_date"
AMOUNT = "etd_amount"
UPLOAD_DATE = "etd_last_upd_date"
CARD_COUNTER = "etd_rfid_slno"
CARD_NO = "etd_rfid_cardno"
CARD_BALANCE = "etd_rfid_bal_amt"
GENDER = "etd_gender"
AGE = "etd_age"
PAYMENT = "etd_cash_or_card"
SCHEDULE_NO = "etd_schd_no"
BUS_TYPE = "etd_bus_type_name"
ROUTE = "etd_route_name"
ROUTE_CODE = "etd_route_no_ucode"
ORIGIN = "etd_from_stage_name"
DESTINATION = "etd_to_stage_name"
ORIGIN_CODE = "etd_from_stage_ucode"
DESTINATION_CODE = "etd_to_stage_ucode"
KMS = "etd_kms"
DIRECTION = "etd_trip_direction"
TICKET_KIND = "etd_ticket_name"
ROUTE_KMS = "etd_route_kms"

# Column groups shared by jobs.
STAGES = (ORIGIN, DESTINATION)
STAGE_CODES = (ORIGIN_CODE, DESTINATION_CODE)
PASSENGERS = (ADULTS, CHILDREN)
ISSUE_TIME = (DATE, TIME)
TRIP = (WAYBILL_NO, TRIP_NO)
IDENTITY = (WAYBILL_NO, TICKET_NO)

# A row missing any of these values is not a valid ticket.
REQUIRED = (TICKET_NO, AMOUNT, KMS, ORIGIN, DESTINATION)

# PAYMENT codes, and the TICKET_KIND value for full-fare tickets.
PAID_IN_CASH = 0
PAID_BY_CARD = 1
FULL_FARE = "PASSENGER"
