"""Price hospital stays on Spark: from raw episodes and yearly price sheets to exact payments."""

from wardledger.rules import AS_WRITTEN, CORRECTED, PricingRules

__all__ = ["AS_WRITTEN", "CORRECTED", "PricingRules"]
