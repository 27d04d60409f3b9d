"""CSV test data for seven synthetic crashes, small enough to compute the report by hand."""

from pathlib import Path

CSV = {
    "unit": """\
CRASH_ID,VEH_MAKE_ID,VEH_BODY_STYL_ID,VEH_COLOR_ID,VEH_HNR_FL,TOT_INJRY_CNT,DEATH_CNT,\
VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID
1,FORD,"PASSENGER CAR, 4-DOOR",RED,Y,5,2,DAMAGED 5,NA,PROOF OF INSURANCE
1,TOYOTA,SPORT UTILITY VEHICLE,BLU,Y,4,1,DAMAGED 6,,INSURANCE BINDER
2,FORD,MOTORCYCLE,RED,N,0,3,NO DAMAGE,DAMAGED 7 HIGHEST,PROOF OF INSURANCE
3,NA,Police Motorcycle,BLU,Y,9,0,DAMAGED 4,INVALID VALUE,PROOF OF INSURANCE
4,DODGE,POLICE CAR/TRUCK,,N,3,0,DAMAGED 6,NA,PROOF OF INSURANCE
5,NISSAN,"PASSENGER CAR, 2-DOOR",RED,Y,3,0,DAMAGED 5,NA,SURETY BOND
6,KIA,NOT REPORTED,RED,N,NA,8,UNKNOWN,,PROOF OF INSURANCE
7,,,RED,N,1,0,DAMAGED 5,NA,PROOF OF INSURANCE
,HONDA,MOTORCYCLE,RED,Y,1,0,NA,NA,NA
""",
    "primary_person": """\
CRASH_ID,PRSN_GNDR_ID,DEATH_CNT,PRSN_INJRY_SEV_ID,PRSN_AIRBAG_ID,PRSN_ETHNICITY_ID,\
PRSN_ALC_RSLT_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,MALE,1,KILLED,NOT DEPLOYED,WHITE,Positive,DRIVER LICENSE,Texas,07001
1,MALE,1,KILLED,DEPLOYED,WHITE,Negative,DRIVER LICENSE,Texas,75001
1,MALE,1,KILLED,NA,HISPANIC,NA,NA,Texas,
2,MALE,3,KILLED,NOT DEPLOYED,BLACK,Positive,COMMERCIAL DRIVER LIC.,Ohio,75002
3,MALE,10,KILLED,NOT DEPLOYED,WHITE,NA,DRIVER LICENSE,Ohio,75003
4,UNKNOWN,0,NOT INJURED,NA,ASIAN,Positive,DRIVER LICENSE,Utah,75004
5,FEMALE,0,NOT INJURED,NA,WHITE,Positive,COMMERCIAL DRIVER LIC.,Ohio,
5,MALE,NA,NOT INJURED,NA,HISPANIC,POSITIVE,UNLICENSED,Ohio,75005
6,,0,NOT INJURED,NA,,NA,DRIVER LICENSE,,75006
7,MALE,2.9,NOT INJURED,NA,WHITE,NA,DRIVER LICENSE,Iowa,75007
,MALE,0,NOT INJURED,NA,WHITE,Positive,DRIVER LICENSE,Ohio,75008
""",
    "charges": """\
CRASH_ID,CHARGE
1,SPEEDING
1,FAIL TO CONTROL SPEED
2,SPEEDING
3,UNSAFE SPEED
3,speeding
4,SPEEDING
5,NO INSURANCE
6,SPEEDING
7,SPEEDING
""",
    "damages": """\
CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,NONE
2,NONE
2,FENCE
3,NONE
5,NONE
6,NONE
7,NONE1
""",
    "endorsements": """\
CRASH_ID,UNIT_NBR,DRVR_LIC_ENDORS_ID
1,1,NONE
""",
    "restrictions": """\
CRASH_ID,UNIT_NBR,DRVR_LIC_RESTRIC_ID
""",
}

# Expected lines of each result file. Analyses 7 and 9 are unordered, so their rows are sorted here.
EXPECTED_REPORT = {
    1: ["NO_OF_MALE_KILLED", "2"],
    2: ["NO_OF_TWO_WHEELERS_BOOKED_FOR_CRASHES", "3"],
    3: ["VEH_MAKE_ID", "FORD", "TOYOTA"],
    4: ["NO_OF_VEHICLES", "3"],
    5: ["DRVR_LIC_STATE_ID,accident_count", "Texas,3"],
    6: ["VEH_MAKE_ID,TOTAL", "DODGE,3", "NISSAN,3", "HONDA,1"],
    7: [
        "VEH_BODY_STYL_ID,PRSN_ETHNICITY_ID",
        '"PASSENGER CAR, 2-DOOR",HISPANIC',
        '"PASSENGER CAR, 2-DOOR",WHITE',
        '"PASSENGER CAR, 4-DOOR",WHITE',
        ",WHITE",
        "MOTORCYCLE,BLACK",
        "NOT REPORTED,",
        "POLICE CAR/TRUCK,ASIAN",
        "Police Motorcycle,WHITE",
        "SPORT UTILITY VEHICLE,WHITE",
    ],
    8: ["DRVR_ZIP,CRASH_COUNT", "07001,2"],
    9: ["CRASH_ID", "1", "2"],
    10: ["VEH_MAKE_ID,count", "FORD,4", "TOYOTA,4", "NA,1", ",1"],
}


def write_inputs(input_dir: Path) -> dict[str, Path]:
    """Write the six CSV files and return their paths by table name."""
    paths = {name: input_dir / f"{name}.csv" for name in CSV}
    for name, path in paths.items():
        path.write_text(CSV[name])
    return paths


def read_report(output_dir: Path) -> dict[int, list[str]]:
    """Read the single CSV file in each result folder into the format of ``EXPECTED_REPORT``."""
    report = {}
    for folder in output_dir.iterdir():
        (csv_path,) = folder.glob("*.csv")
        header, *rows = csv_path.read_text().splitlines()
        report[int(folder.name)] = [
            header,
            *(sorted(rows) if folder.name in ("7", "9") else rows),
        ]
    return report
