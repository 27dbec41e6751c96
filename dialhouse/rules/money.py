"""SQL predicates for payment and billing rows. Statuses and charge types must match exactly."""

IS_SUCCESSFUL = "status = 'SUCCESS'"
FAILED = "status = 'FAILED'"

MONTHLY_FEE = "monthly_fee"
IS_FEE = f"charge_type = '{MONTHLY_FEE}'"
IS_DISCOUNT = "charge_type = 'discount'"
IS_ADJUSTMENT = "charge_type = 'adjustment'"
