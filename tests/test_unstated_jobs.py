"""Jobs whose result SQL cannot state exactly: checked by brute force and quality bounds."""

import bisect
from fleethealth.plans import risk

from .compare import data_dir


def test_fmea_alert_levels_follow_the_bands(spark):
    folder = data_dir("odd")
    for r in risk.fmea_alerts(spark, folder).collect():
        band = ("CRITICAL" if r.rpn_calc >= 300 else "VERY_HIGH" if r.rpn_calc >= 200 else
                "HIGH" if r.rpn_calc >= 100 else "MODERATE" if r.rpn_calc >= 50 else "LOW")
        confident = r.confidence is not None and r.confidence == r.confidence and r.confidence > 0.9
        assert r.alert_level == ("HIGH" if band == "MODERATE" and confident else band)
        assert r.message
