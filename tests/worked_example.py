"""Nine small CSV feeds with hand-computed expected warehouse results. The phone numbers are fictitious."""

from dialhouse.schema import FEEDS

FEED_LINES = {
    "subscribers": [
        "S1,79000000001,B2C_prepaid,Mass,ACTIVE,2024-01-01,,Aland,North,Alpha",
        "S2,79000000002,B2C_postpaid,Mass,BLOCKED,2024-01-01,2024-02-01,Aland,North,",
        "S3,79000000003,B2B,,ACTIVE,2024-02-10,2024-02-29,,,",
        "S4,79000000004,B2B,Business,ACTIVE,2023-12-30,,Aland,North,Alpha",
        ",79000000005,B2B,Business,ACTIVE,2024-01-05,,Aland,South,Beta",
    ],
    "tariffs": [
        "T1,Basic,voice,True,2023-01-01,",
        "T2,Basic,data_oriented,,2023-01-01,",
    ],
    "services": ["VOICE,Calls,voice,False", "DATA,Internet,data,False"],
    "channels": ["APP,App,online"],
    "cell_sites": ["C1,Aland,North,Alpha,4G,Site 1", "C2,,,,5G,Site 2"],
    "usage_events": [
        "U1,2024-01-06 10:05:45,S1,T1,VOICE,C1,60,,1,1.0000",
        "U1,2024-01-06 10:05:45,S1,T1,VOICE,C1,60,,1,1.0000",
        "U2,2024-01-31 23:59:59,S2,T2,DATA,C9,,5.5,5.5,0.0101",
        "U3,2024-02-15 08:00:00,S3,T9,DATA,C2,0,1,1,",
        "U4,2024-03-01 12:30:00,S9,T1,VOICE,C1,10,0,1,9",
        "U5,2024-01-07 10:05:00,S1,T1,FAX,C1,0,0,1,9",
    ],
    "billing": [
        'B1,2024-01-02 03:00:00,S1,T1,500,monthly_fee,"Fee, ""basic"""',
        "B2,2024-01-02 03:00:00,S1,T9,-50,discount,",
        "B3,2024-01-02 03:00:00,S9,T1,,monthly_fee,",
    ],
    "payments": [
        "P1,2024-01-03 09:15:00,S1,APP,450,card,SUCCESS",
        "P2,2024-01-03 09:15:00,S2,KIOSK,100,cash,FAILED",
    ],
    "network_kpi": [
        "K1,2024-01-06 10:45:00,C1,100,3,2,1",
        "K2,2024-01-06 11:00:00,C1,50.5,1000,1000,0",
        "K3,2024-01-06 11:00:00,C1,,10,,1",
        "K4,2024-01-06 11:00:00,C2,7,0,0,0",
        "K5,2024-01-06 11:00:00,C9,1,1,1,0",
    ],
}

EXPECTED_ROW_COUNTS = {
    "dim_date": 63,
    "dim_time": 8,
    "dim_geo": 3,
    "dim_subscriber": 4,
    "dim_tariff": 2,
    "dim_service": 2,
    "dim_cell_site": 2,
    "dim_channel": 1,
    "fact_usage": 4,
    "fact_billing": 2,
    "fact_payment": 2,
    "fact_network_kpi": 4,
}


def write_feed_folder(folder, **extra_lines):
    """Write each example feed as a CSV file, appending any extra lines, and return the folder path."""
    folder.mkdir()
    for name, lines in FEED_LINES.items():
        content = [",".join(FEEDS[name].columns), *lines, *extra_lines.get(name, [])]
        (folder / f"{name}.csv").write_text("\n".join(content) + "\n")
    return str(folder)
