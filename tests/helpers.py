"""Small builders for hand-made test frames."""

from pyspark.sql import SparkSession

from clickguard import schemas


def views_frame(spark: SparkSession, rows):
    """Landed views from ``(ip, item_id, device_type, epoch)`` tuples; record ids are positions."""
    data = [
        (i, None, None if item is None else str(item), None if epoch is None else f"{epoch}.0", device, ip)
        for i, (ip, item, device, epoch) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.VIEW_WIRE)


def reviews_frame(spark: SparkSession, rows):
    """Landed reviews from ``(item_id, ip, title, text, stars)`` tuples."""
    data = [
        (i, None, str(item), "1606824000.0", "mobile", ip, title, text, None if stars is None else str(stars))
        for i, (item, ip, title, text, stars) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.REVIEW_WIRE)


def blocklist_frame(spark: SparkSession, ips):
    return spark.createDataFrame([(ip, None) for ip in ips], schemas.BLOCKLIST)
