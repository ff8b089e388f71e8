from datetime import datetime, timezone

from ctrforge.schemas import RAW_LOG_SCHEMA


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def log_row(log_type="V", inventory="100", campaign="c1", ip="1.2.3.4", at=None, **extra):
    """One raw-log row; unspecified columns get plain, valid values."""
    row = {
        "media_id": "m1", "inventory_id": inventory, "frame_id": "f1", "log_type": log_type,
        "ad_type": "AD", "ad_product": "mba", "ad_campaign": campaign, "adver_id": "adv1",
        "product_code": "p1", "cpoint": 0, "mpoint": 0, "auid": "u1", "remote_ip": ip,
        "platform": "web", "device": "PC", "browser": '{"code":"01"}', "created_date": at,
        "freq_log": None, "t_time": None, "kno": None, "kwrd_seq": None, "gender": None,
        "age": None, "os_code": "WIN", "price": None, "frame_combi_key": None,
    }
    row.update(extra)
    return row


def log_frame(spark, rows):
    from decimal import Decimal
    tuples = []
    for r in rows:
        r = dict(r)
        for k in ("cpoint", "mpoint", "price"):
            if r[k] is not None:
                r[k] = Decimal(str(r[k])).quantize(Decimal("0.01"))
        tuples.append(tuple(r[f.name] for f in RAW_LOG_SCHEMA.fields))
    nullable = RAW_LOG_SCHEMA.__class__([f.__class__(f.name, f.dataType, True) for f in RAW_LOG_SCHEMA.fields])
    return spark.createDataFrame(tuples, nullable)
