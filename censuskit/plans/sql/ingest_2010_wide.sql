-- Wide records of the 2010 deliveries: geography and both count segments of each (STUSAB, record number),
-- complete states only, repeated lines once; a record missing from a file has nulls for that file's fields.
WITH raw AS (
  SELECT path, line_no, line FROM geo_lines UNION ALL SELECT path, line_no, line FROM count_lines
), l AS (
  SELECT DISTINCT path, line_no, regexp_replace(line, '\r$', '') AS line FROM raw
), d0 AS (
  SELECT *, TRY_CAST(split_part(path, '/', 1) AS INTEGER) AS vintage, lower(substr(split_part(path, '/', 3), 1, 2)) AS st,
         CASE WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}geo[0-9]*\.u?pl') THEN 'geo'
              WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}00001[0-9]*\.u?pl') THEN 'segment1'
              WHEN regexp_full_match(lower(split_part(path, '/', 3)), '[a-z]{2}00002[0-9]*\.u?pl') THEN 'segment2' END AS kind
  FROM l
), complete AS (
  SELECT st FROM d0 WHERE vintage = 2010 AND kind IS NOT NULL GROUP BY st
  HAVING bool_or(kind = 'geo') AND bool_or(kind = 'segment1') AND bool_or(kind = 'segment2')
), d AS (
  SELECT d0.* FROM d0 JOIN complete USING (st) WHERE vintage = 2010
), g0 AS (
  SELECT st,
    nullif(trim(substr(line, 1, 6)), '') AS "FILEID",
    nullif(trim(substr(line, 7, 2)), '') AS "STUSAB",
    nullif(trim(substr(line, 9, 3)), '') AS "SUMLEV",
    nullif(trim(substr(line, 12, 2)), '') AS "GEOCOMP",
    nullif(trim(substr(line, 14, 3)), '') AS "CHARITER",
    nullif(trim(substr(line, 17, 2)), '') AS "CIFSN",
    nullif(trim(substr(line, 19, 7)), '') AS "LOGRECNO",
    nullif(trim(substr(line, 26, 1)), '') AS "REGION",
    nullif(trim(substr(line, 27, 1)), '') AS "DIVISION",
    nullif(trim(substr(line, 28, 2)), '') AS "STATE",
    nullif(trim(substr(line, 30, 3)), '') AS "COUNTY",
    nullif(trim(substr(line, 33, 2)), '') AS "COUNTYCC",
    nullif(trim(substr(line, 35, 2)), '') AS "COUNTYSC",
    nullif(trim(substr(line, 37, 5)), '') AS "COUSUB",
    nullif(trim(substr(line, 42, 2)), '') AS "COUSUBCC",
    nullif(trim(substr(line, 44, 2)), '') AS "COUSUBSC",
    nullif(trim(substr(line, 46, 5)), '') AS "PLACE",
    nullif(trim(substr(line, 51, 2)), '') AS "PLACECC",
    nullif(trim(substr(line, 53, 2)), '') AS "PLACESC",
    nullif(trim(substr(line, 55, 6)), '') AS "TRACT",
    nullif(trim(substr(line, 61, 1)), '') AS "BLKGRP",
    nullif(trim(substr(line, 62, 4)), '') AS "BLOCK",
    nullif(trim(substr(line, 66, 2)), '') AS "IUC",
    nullif(trim(substr(line, 68, 5)), '') AS "CONCIT",
    nullif(trim(substr(line, 73, 2)), '') AS "CONCITCC",
    nullif(trim(substr(line, 75, 2)), '') AS "CONCITSC",
    nullif(trim(substr(line, 77, 4)), '') AS "AIANHH",
    nullif(trim(substr(line, 81, 5)), '') AS "AIANHHFP",
    nullif(trim(substr(line, 86, 2)), '') AS "AIANHHCC",
    nullif(trim(substr(line, 88, 1)), '') AS "AIHHTLI",
    nullif(trim(substr(line, 89, 3)), '') AS "AITSCE",
    nullif(trim(substr(line, 92, 5)), '') AS "AITS",
    nullif(trim(substr(line, 97, 2)), '') AS "AITSCC",
    nullif(trim(substr(line, 99, 6)), '') AS "TTRACT",
    nullif(trim(substr(line, 105, 1)), '') AS "TBLKGRP",
    nullif(trim(substr(line, 106, 5)), '') AS "ANRC",
    nullif(trim(substr(line, 111, 2)), '') AS "ANRCCC",
    nullif(trim(substr(line, 113, 5)), '') AS "CBSA",
    nullif(trim(substr(line, 118, 2)), '') AS "CBSASC",
    nullif(trim(substr(line, 120, 5)), '') AS "METDIV",
    nullif(trim(substr(line, 125, 3)), '') AS "CSA",
    nullif(trim(substr(line, 128, 5)), '') AS "NECTA",
    nullif(trim(substr(line, 133, 2)), '') AS "NECTASC",
    nullif(trim(substr(line, 135, 5)), '') AS "NECTADIV",
    nullif(trim(substr(line, 140, 3)), '') AS "CNECTA",
    nullif(trim(substr(line, 143, 1)), '') AS "CBSAPCI",
    nullif(trim(substr(line, 144, 1)), '') AS "NECTAPCI",
    nullif(trim(substr(line, 145, 5)), '') AS "UA",
    nullif(trim(substr(line, 150, 2)), '') AS "UASC",
    nullif(trim(substr(line, 152, 1)), '') AS "UATYPE",
    nullif(trim(substr(line, 153, 1)), '') AS "UR",
    nullif(trim(substr(line, 154, 2)), '') AS "CD",
    nullif(trim(substr(line, 156, 3)), '') AS "SLDU",
    nullif(trim(substr(line, 159, 3)), '') AS "SLDL",
    nullif(trim(substr(line, 162, 6)), '') AS "VTD",
    nullif(trim(substr(line, 168, 1)), '') AS "VTDI",
    nullif(trim(substr(line, 169, 3)), '') AS "RESERVE2",
    nullif(trim(substr(line, 172, 5)), '') AS "ZCTA5",
    nullif(trim(substr(line, 177, 5)), '') AS "SUBMCD",
    nullif(trim(substr(line, 182, 2)), '') AS "SUBMCDCC",
    nullif(trim(substr(line, 184, 5)), '') AS "SDELM",
    nullif(trim(substr(line, 189, 5)), '') AS "SDSEC",
    nullif(trim(substr(line, 194, 5)), '') AS "SDUNI",
    nullif(trim(substr(line, 199, 14)), '') AS "AREALAND",
    nullif(trim(substr(line, 213, 14)), '') AS "AREAWATR",
    nullif(trim(substr(line, 227, 90)), '') AS "NAME",
    nullif(trim(substr(line, 317, 1)), '') AS "FUNCSTAT",
    nullif(trim(substr(line, 318, 1)), '') AS "GCUNI",
    nullif(trim(substr(line, 319, 9)), '') AS "POP100",
    nullif(trim(substr(line, 328, 9)), '') AS "HU100",
    nullif(trim(substr(line, 337, 11)), '') AS "INTPTLAT",
    nullif(trim(substr(line, 348, 12)), '') AS "INTPTLON",
    nullif(trim(substr(line, 360, 2)), '') AS "LSADC",
    nullif(trim(substr(line, 362, 1)), '') AS "PARTFLAG",
    nullif(trim(substr(line, 363, 6)), '') AS "RESERVE3",
    nullif(trim(substr(line, 369, 5)), '') AS "UGA",
    nullif(trim(substr(line, 374, 8)), '') AS "STATENS",
    nullif(trim(substr(line, 382, 8)), '') AS "COUNTYNS",
    nullif(trim(substr(line, 390, 8)), '') AS "COUSUBNS",
    nullif(trim(substr(line, 398, 8)), '') AS "PLACENS",
    nullif(trim(substr(line, 406, 8)), '') AS "CONCITNS",
    nullif(trim(substr(line, 414, 8)), '') AS "AIANHHNS",
    nullif(trim(substr(line, 422, 8)), '') AS "AITSNS",
    nullif(trim(substr(line, 430, 8)), '') AS "ANRCNS",
    nullif(trim(substr(line, 438, 8)), '') AS "SUBMCDNS",
    nullif(trim(substr(line, 446, 2)), '') AS "CD113",
    nullif(trim(substr(line, 448, 2)), '') AS "CD114",
    nullif(trim(substr(line, 450, 2)), '') AS "CD115",
    nullif(trim(substr(line, 452, 3)), '') AS "SLDU2",
    nullif(trim(substr(line, 455, 3)), '') AS "SLDU3",
    nullif(trim(substr(line, 458, 3)), '') AS "SLDU4",
    nullif(trim(substr(line, 461, 3)), '') AS "SLDL2",
    nullif(trim(substr(line, 464, 3)), '') AS "SLDL3",
    nullif(trim(substr(line, 467, 3)), '') AS "SLDL4",
    nullif(trim(substr(line, 470, 2)), '') AS "AIANHHSC",
    nullif(trim(substr(line, 472, 2)), '') AS "CSASC",
    nullif(trim(substr(line, 474, 2)), '') AS "CNECTASC",
    nullif(trim(substr(line, 476, 1)), '') AS "MEMI",
    nullif(trim(substr(line, 477, 1)), '') AS "NMEMI",
    nullif(trim(substr(line, 478, 5)), '') AS "PUMA",
    nullif(trim(substr(line, 483, 18)), '') AS "RESERVED"
  FROM (SELECT st, line FROM d WHERE kind = 'geo')
), a0 AS (
  SELECT st,
    nullif(trim(parts[1]), '') AS "FILEID",
    nullif(trim(parts[2]), '') AS "STUSAB",
    nullif(trim(parts[3]), '') AS "CHARITER",
    nullif(trim(parts[4]), '') AS "CIFSN",
    nullif(trim(parts[5]), '') AS "LOGRECNO",
    TRY_CAST(parts[6] AS BIGINT) AS "P0010001",
    TRY_CAST(parts[7] AS BIGINT) AS "P0010002",
    TRY_CAST(parts[8] AS BIGINT) AS "P0010003",
    TRY_CAST(parts[9] AS BIGINT) AS "P0010004",
    TRY_CAST(parts[10] AS BIGINT) AS "P0010005",
    TRY_CAST(parts[11] AS BIGINT) AS "P0010006",
    TRY_CAST(parts[12] AS BIGINT) AS "P0010007",
    TRY_CAST(parts[13] AS BIGINT) AS "P0010008",
    TRY_CAST(parts[14] AS BIGINT) AS "P0010009",
    TRY_CAST(parts[15] AS BIGINT) AS "P0010010",
    TRY_CAST(parts[16] AS BIGINT) AS "P0010011",
    TRY_CAST(parts[17] AS BIGINT) AS "P0010012",
    TRY_CAST(parts[18] AS BIGINT) AS "P0010013",
    TRY_CAST(parts[19] AS BIGINT) AS "P0010014",
    TRY_CAST(parts[20] AS BIGINT) AS "P0010015",
    TRY_CAST(parts[21] AS BIGINT) AS "P0010016",
    TRY_CAST(parts[22] AS BIGINT) AS "P0010017",
    TRY_CAST(parts[23] AS BIGINT) AS "P0010018",
    TRY_CAST(parts[24] AS BIGINT) AS "P0010019",
    TRY_CAST(parts[25] AS BIGINT) AS "P0010020",
    TRY_CAST(parts[26] AS BIGINT) AS "P0010021",
    TRY_CAST(parts[27] AS BIGINT) AS "P0010022",
    TRY_CAST(parts[28] AS BIGINT) AS "P0010023",
    TRY_CAST(parts[29] AS BIGINT) AS "P0010024",
    TRY_CAST(parts[30] AS BIGINT) AS "P0010025",
    TRY_CAST(parts[31] AS BIGINT) AS "P0010026",
    TRY_CAST(parts[32] AS BIGINT) AS "P0010027",
    TRY_CAST(parts[33] AS BIGINT) AS "P0010028",
    TRY_CAST(parts[34] AS BIGINT) AS "P0010029",
    TRY_CAST(parts[35] AS BIGINT) AS "P0010030",
    TRY_CAST(parts[36] AS BIGINT) AS "P0010031",
    TRY_CAST(parts[37] AS BIGINT) AS "P0010032",
    TRY_CAST(parts[38] AS BIGINT) AS "P0010033",
    TRY_CAST(parts[39] AS BIGINT) AS "P0010034",
    TRY_CAST(parts[40] AS BIGINT) AS "P0010035",
    TRY_CAST(parts[41] AS BIGINT) AS "P0010036",
    TRY_CAST(parts[42] AS BIGINT) AS "P0010037",
    TRY_CAST(parts[43] AS BIGINT) AS "P0010038",
    TRY_CAST(parts[44] AS BIGINT) AS "P0010039",
    TRY_CAST(parts[45] AS BIGINT) AS "P0010040",
    TRY_CAST(parts[46] AS BIGINT) AS "P0010041",
    TRY_CAST(parts[47] AS BIGINT) AS "P0010042",
    TRY_CAST(parts[48] AS BIGINT) AS "P0010043",
    TRY_CAST(parts[49] AS BIGINT) AS "P0010044",
    TRY_CAST(parts[50] AS BIGINT) AS "P0010045",
    TRY_CAST(parts[51] AS BIGINT) AS "P0010046",
    TRY_CAST(parts[52] AS BIGINT) AS "P0010047",
    TRY_CAST(parts[53] AS BIGINT) AS "P0010048",
    TRY_CAST(parts[54] AS BIGINT) AS "P0010049",
    TRY_CAST(parts[55] AS BIGINT) AS "P0010050",
    TRY_CAST(parts[56] AS BIGINT) AS "P0010051",
    TRY_CAST(parts[57] AS BIGINT) AS "P0010052",
    TRY_CAST(parts[58] AS BIGINT) AS "P0010053",
    TRY_CAST(parts[59] AS BIGINT) AS "P0010054",
    TRY_CAST(parts[60] AS BIGINT) AS "P0010055",
    TRY_CAST(parts[61] AS BIGINT) AS "P0010056",
    TRY_CAST(parts[62] AS BIGINT) AS "P0010057",
    TRY_CAST(parts[63] AS BIGINT) AS "P0010058",
    TRY_CAST(parts[64] AS BIGINT) AS "P0010059",
    TRY_CAST(parts[65] AS BIGINT) AS "P0010060",
    TRY_CAST(parts[66] AS BIGINT) AS "P0010061",
    TRY_CAST(parts[67] AS BIGINT) AS "P0010062",
    TRY_CAST(parts[68] AS BIGINT) AS "P0010063",
    TRY_CAST(parts[69] AS BIGINT) AS "P0010064",
    TRY_CAST(parts[70] AS BIGINT) AS "P0010065",
    TRY_CAST(parts[71] AS BIGINT) AS "P0010066",
    TRY_CAST(parts[72] AS BIGINT) AS "P0010067",
    TRY_CAST(parts[73] AS BIGINT) AS "P0010068",
    TRY_CAST(parts[74] AS BIGINT) AS "P0010069",
    TRY_CAST(parts[75] AS BIGINT) AS "P0010070",
    TRY_CAST(parts[76] AS BIGINT) AS "P0010071",
    TRY_CAST(parts[77] AS BIGINT) AS "P0020001",
    TRY_CAST(parts[78] AS BIGINT) AS "P0020002",
    TRY_CAST(parts[79] AS BIGINT) AS "P0020003",
    TRY_CAST(parts[80] AS BIGINT) AS "P0020004",
    TRY_CAST(parts[81] AS BIGINT) AS "P0020005",
    TRY_CAST(parts[82] AS BIGINT) AS "P0020006",
    TRY_CAST(parts[83] AS BIGINT) AS "P0020007",
    TRY_CAST(parts[84] AS BIGINT) AS "P0020008",
    TRY_CAST(parts[85] AS BIGINT) AS "P0020009",
    TRY_CAST(parts[86] AS BIGINT) AS "P0020010",
    TRY_CAST(parts[87] AS BIGINT) AS "P0020011",
    TRY_CAST(parts[88] AS BIGINT) AS "P0020012",
    TRY_CAST(parts[89] AS BIGINT) AS "P0020013",
    TRY_CAST(parts[90] AS BIGINT) AS "P0020014",
    TRY_CAST(parts[91] AS BIGINT) AS "P0020015",
    TRY_CAST(parts[92] AS BIGINT) AS "P0020016",
    TRY_CAST(parts[93] AS BIGINT) AS "P0020017",
    TRY_CAST(parts[94] AS BIGINT) AS "P0020018",
    TRY_CAST(parts[95] AS BIGINT) AS "P0020019",
    TRY_CAST(parts[96] AS BIGINT) AS "P0020020",
    TRY_CAST(parts[97] AS BIGINT) AS "P0020021",
    TRY_CAST(parts[98] AS BIGINT) AS "P0020022",
    TRY_CAST(parts[99] AS BIGINT) AS "P0020023",
    TRY_CAST(parts[100] AS BIGINT) AS "P0020024",
    TRY_CAST(parts[101] AS BIGINT) AS "P0020025",
    TRY_CAST(parts[102] AS BIGINT) AS "P0020026",
    TRY_CAST(parts[103] AS BIGINT) AS "P0020027",
    TRY_CAST(parts[104] AS BIGINT) AS "P0020028",
    TRY_CAST(parts[105] AS BIGINT) AS "P0020029",
    TRY_CAST(parts[106] AS BIGINT) AS "P0020030",
    TRY_CAST(parts[107] AS BIGINT) AS "P0020031",
    TRY_CAST(parts[108] AS BIGINT) AS "P0020032",
    TRY_CAST(parts[109] AS BIGINT) AS "P0020033",
    TRY_CAST(parts[110] AS BIGINT) AS "P0020034",
    TRY_CAST(parts[111] AS BIGINT) AS "P0020035",
    TRY_CAST(parts[112] AS BIGINT) AS "P0020036",
    TRY_CAST(parts[113] AS BIGINT) AS "P0020037",
    TRY_CAST(parts[114] AS BIGINT) AS "P0020038",
    TRY_CAST(parts[115] AS BIGINT) AS "P0020039",
    TRY_CAST(parts[116] AS BIGINT) AS "P0020040",
    TRY_CAST(parts[117] AS BIGINT) AS "P0020041",
    TRY_CAST(parts[118] AS BIGINT) AS "P0020042",
    TRY_CAST(parts[119] AS BIGINT) AS "P0020043",
    TRY_CAST(parts[120] AS BIGINT) AS "P0020044",
    TRY_CAST(parts[121] AS BIGINT) AS "P0020045",
    TRY_CAST(parts[122] AS BIGINT) AS "P0020046",
    TRY_CAST(parts[123] AS BIGINT) AS "P0020047",
    TRY_CAST(parts[124] AS BIGINT) AS "P0020048",
    TRY_CAST(parts[125] AS BIGINT) AS "P0020049",
    TRY_CAST(parts[126] AS BIGINT) AS "P0020050",
    TRY_CAST(parts[127] AS BIGINT) AS "P0020051",
    TRY_CAST(parts[128] AS BIGINT) AS "P0020052",
    TRY_CAST(parts[129] AS BIGINT) AS "P0020053",
    TRY_CAST(parts[130] AS BIGINT) AS "P0020054",
    TRY_CAST(parts[131] AS BIGINT) AS "P0020055",
    TRY_CAST(parts[132] AS BIGINT) AS "P0020056",
    TRY_CAST(parts[133] AS BIGINT) AS "P0020057",
    TRY_CAST(parts[134] AS BIGINT) AS "P0020058",
    TRY_CAST(parts[135] AS BIGINT) AS "P0020059",
    TRY_CAST(parts[136] AS BIGINT) AS "P0020060",
    TRY_CAST(parts[137] AS BIGINT) AS "P0020061",
    TRY_CAST(parts[138] AS BIGINT) AS "P0020062",
    TRY_CAST(parts[139] AS BIGINT) AS "P0020063",
    TRY_CAST(parts[140] AS BIGINT) AS "P0020064",
    TRY_CAST(parts[141] AS BIGINT) AS "P0020065",
    TRY_CAST(parts[142] AS BIGINT) AS "P0020066",
    TRY_CAST(parts[143] AS BIGINT) AS "P0020067",
    TRY_CAST(parts[144] AS BIGINT) AS "P0020068",
    TRY_CAST(parts[145] AS BIGINT) AS "P0020069",
    TRY_CAST(parts[146] AS BIGINT) AS "P0020070",
    TRY_CAST(parts[147] AS BIGINT) AS "P0020071",
    TRY_CAST(parts[148] AS BIGINT) AS "P0020072",
    TRY_CAST(parts[149] AS BIGINT) AS "P0020073"
  FROM (SELECT st, string_split(line, ',') AS parts FROM d WHERE kind = 'segment1')
), b0 AS (
  SELECT st,
    nullif(trim(parts[1]), '') AS "FILEID",
    nullif(trim(parts[2]), '') AS "STUSAB",
    nullif(trim(parts[3]), '') AS "CHARITER",
    nullif(trim(parts[4]), '') AS "CIFSN",
    nullif(trim(parts[5]), '') AS "LOGRECNO",
    TRY_CAST(parts[6] AS BIGINT) AS "P0030001",
    TRY_CAST(parts[7] AS BIGINT) AS "P0030002",
    TRY_CAST(parts[8] AS BIGINT) AS "P0030003",
    TRY_CAST(parts[9] AS BIGINT) AS "P0030004",
    TRY_CAST(parts[10] AS BIGINT) AS "P0030005",
    TRY_CAST(parts[11] AS BIGINT) AS "P0030006",
    TRY_CAST(parts[12] AS BIGINT) AS "P0030007",
    TRY_CAST(parts[13] AS BIGINT) AS "P0030008",
    TRY_CAST(parts[14] AS BIGINT) AS "P0030009",
    TRY_CAST(parts[15] AS BIGINT) AS "P0030010",
    TRY_CAST(parts[16] AS BIGINT) AS "P0030011",
    TRY_CAST(parts[17] AS BIGINT) AS "P0030012",
    TRY_CAST(parts[18] AS BIGINT) AS "P0030013",
    TRY_CAST(parts[19] AS BIGINT) AS "P0030014",
    TRY_CAST(parts[20] AS BIGINT) AS "P0030015",
    TRY_CAST(parts[21] AS BIGINT) AS "P0030016",
    TRY_CAST(parts[22] AS BIGINT) AS "P0030017",
    TRY_CAST(parts[23] AS BIGINT) AS "P0030018",
    TRY_CAST(parts[24] AS BIGINT) AS "P0030019",
    TRY_CAST(parts[25] AS BIGINT) AS "P0030020",
    TRY_CAST(parts[26] AS BIGINT) AS "P0030021",
    TRY_CAST(parts[27] AS BIGINT) AS "P0030022",
    TRY_CAST(parts[28] AS BIGINT) AS "P0030023",
    TRY_CAST(parts[29] AS BIGINT) AS "P0030024",
    TRY_CAST(parts[30] AS BIGINT) AS "P0030025",
    TRY_CAST(parts[31] AS BIGINT) AS "P0030026",
    TRY_CAST(parts[32] AS BIGINT) AS "P0030027",
    TRY_CAST(parts[33] AS BIGINT) AS "P0030028",
    TRY_CAST(parts[34] AS BIGINT) AS "P0030029",
    TRY_CAST(parts[35] AS BIGINT) AS "P0030030",
    TRY_CAST(parts[36] AS BIGINT) AS "P0030031",
    TRY_CAST(parts[37] AS BIGINT) AS "P0030032",
    TRY_CAST(parts[38] AS BIGINT) AS "P0030033",
    TRY_CAST(parts[39] AS BIGINT) AS "P0030034",
    TRY_CAST(parts[40] AS BIGINT) AS "P0030035",
    TRY_CAST(parts[41] AS BIGINT) AS "P0030036",
    TRY_CAST(parts[42] AS BIGINT) AS "P0030037",
    TRY_CAST(parts[43] AS BIGINT) AS "P0030038",
    TRY_CAST(parts[44] AS BIGINT) AS "P0030039",
    TRY_CAST(parts[45] AS BIGINT) AS "P0030040",
    TRY_CAST(parts[46] AS BIGINT) AS "P0030041",
    TRY_CAST(parts[47] AS BIGINT) AS "P0030042",
    TRY_CAST(parts[48] AS BIGINT) AS "P0030043",
    TRY_CAST(parts[49] AS BIGINT) AS "P0030044",
    TRY_CAST(parts[50] AS BIGINT) AS "P0030045",
    TRY_CAST(parts[51] AS BIGINT) AS "P0030046",
    TRY_CAST(parts[52] AS BIGINT) AS "P0030047",
    TRY_CAST(parts[53] AS BIGINT) AS "P0030048",
    TRY_CAST(parts[54] AS BIGINT) AS "P0030049",
    TRY_CAST(parts[55] AS BIGINT) AS "P0030050",
    TRY_CAST(parts[56] AS BIGINT) AS "P0030051",
    TRY_CAST(parts[57] AS BIGINT) AS "P0030052",
    TRY_CAST(parts[58] AS BIGINT) AS "P0030053",
    TRY_CAST(parts[59] AS BIGINT) AS "P0030054",
    TRY_CAST(parts[60] AS BIGINT) AS "P0030055",
    TRY_CAST(parts[61] AS BIGINT) AS "P0030056",
    TRY_CAST(parts[62] AS BIGINT) AS "P0030057",
    TRY_CAST(parts[63] AS BIGINT) AS "P0030058",
    TRY_CAST(parts[64] AS BIGINT) AS "P0030059",
    TRY_CAST(parts[65] AS BIGINT) AS "P0030060",
    TRY_CAST(parts[66] AS BIGINT) AS "P0030061",
    TRY_CAST(parts[67] AS BIGINT) AS "P0030062",
    TRY_CAST(parts[68] AS BIGINT) AS "P0030063",
    TRY_CAST(parts[69] AS BIGINT) AS "P0030064",
    TRY_CAST(parts[70] AS BIGINT) AS "P0030065",
    TRY_CAST(parts[71] AS BIGINT) AS "P0030066",
    TRY_CAST(parts[72] AS BIGINT) AS "P0030067",
    TRY_CAST(parts[73] AS BIGINT) AS "P0030068",
    TRY_CAST(parts[74] AS BIGINT) AS "P0030069",
    TRY_CAST(parts[75] AS BIGINT) AS "P0030070",
    TRY_CAST(parts[76] AS BIGINT) AS "P0030071",
    TRY_CAST(parts[77] AS BIGINT) AS "P0040001",
    TRY_CAST(parts[78] AS BIGINT) AS "P0040002",
    TRY_CAST(parts[79] AS BIGINT) AS "P0040003",
    TRY_CAST(parts[80] AS BIGINT) AS "P0040004",
    TRY_CAST(parts[81] AS BIGINT) AS "P0040005",
    TRY_CAST(parts[82] AS BIGINT) AS "P0040006",
    TRY_CAST(parts[83] AS BIGINT) AS "P0040007",
    TRY_CAST(parts[84] AS BIGINT) AS "P0040008",
    TRY_CAST(parts[85] AS BIGINT) AS "P0040009",
    TRY_CAST(parts[86] AS BIGINT) AS "P0040010",
    TRY_CAST(parts[87] AS BIGINT) AS "P0040011",
    TRY_CAST(parts[88] AS BIGINT) AS "P0040012",
    TRY_CAST(parts[89] AS BIGINT) AS "P0040013",
    TRY_CAST(parts[90] AS BIGINT) AS "P0040014",
    TRY_CAST(parts[91] AS BIGINT) AS "P0040015",
    TRY_CAST(parts[92] AS BIGINT) AS "P0040016",
    TRY_CAST(parts[93] AS BIGINT) AS "P0040017",
    TRY_CAST(parts[94] AS BIGINT) AS "P0040018",
    TRY_CAST(parts[95] AS BIGINT) AS "P0040019",
    TRY_CAST(parts[96] AS BIGINT) AS "P0040020",
    TRY_CAST(parts[97] AS BIGINT) AS "P0040021",
    TRY_CAST(parts[98] AS BIGINT) AS "P0040022",
    TRY_CAST(parts[99] AS BIGINT) AS "P0040023",
    TRY_CAST(parts[100] AS BIGINT) AS "P0040024",
    TRY_CAST(parts[101] AS BIGINT) AS "P0040025",
    TRY_CAST(parts[102] AS BIGINT) AS "P0040026",
    TRY_CAST(parts[103] AS BIGINT) AS "P0040027",
    TRY_CAST(parts[104] AS BIGINT) AS "P0040028",
    TRY_CAST(parts[105] AS BIGINT) AS "P0040029",
    TRY_CAST(parts[106] AS BIGINT) AS "P0040030",
    TRY_CAST(parts[107] AS BIGINT) AS "P0040031",
    TRY_CAST(parts[108] AS BIGINT) AS "P0040032",
    TRY_CAST(parts[109] AS BIGINT) AS "P0040033",
    TRY_CAST(parts[110] AS BIGINT) AS "P0040034",
    TRY_CAST(parts[111] AS BIGINT) AS "P0040035",
    TRY_CAST(parts[112] AS BIGINT) AS "P0040036",
    TRY_CAST(parts[113] AS BIGINT) AS "P0040037",
    TRY_CAST(parts[114] AS BIGINT) AS "P0040038",
    TRY_CAST(parts[115] AS BIGINT) AS "P0040039",
    TRY_CAST(parts[116] AS BIGINT) AS "P0040040",
    TRY_CAST(parts[117] AS BIGINT) AS "P0040041",
    TRY_CAST(parts[118] AS BIGINT) AS "P0040042",
    TRY_CAST(parts[119] AS BIGINT) AS "P0040043",
    TRY_CAST(parts[120] AS BIGINT) AS "P0040044",
    TRY_CAST(parts[121] AS BIGINT) AS "P0040045",
    TRY_CAST(parts[122] AS BIGINT) AS "P0040046",
    TRY_CAST(parts[123] AS BIGINT) AS "P0040047",
    TRY_CAST(parts[124] AS BIGINT) AS "P0040048",
    TRY_CAST(parts[125] AS BIGINT) AS "P0040049",
    TRY_CAST(parts[126] AS BIGINT) AS "P0040050",
    TRY_CAST(parts[127] AS BIGINT) AS "P0040051",
    TRY_CAST(parts[128] AS BIGINT) AS "P0040052",
    TRY_CAST(parts[129] AS BIGINT) AS "P0040053",
    TRY_CAST(parts[130] AS BIGINT) AS "P0040054",
    TRY_CAST(parts[131] AS BIGINT) AS "P0040055",
    TRY_CAST(parts[132] AS BIGINT) AS "P0040056",
    TRY_CAST(parts[133] AS BIGINT) AS "P0040057",
    TRY_CAST(parts[134] AS BIGINT) AS "P0040058",
    TRY_CAST(parts[135] AS BIGINT) AS "P0040059",
    TRY_CAST(parts[136] AS BIGINT) AS "P0040060",
    TRY_CAST(parts[137] AS BIGINT) AS "P0040061",
    TRY_CAST(parts[138] AS BIGINT) AS "P0040062",
    TRY_CAST(parts[139] AS BIGINT) AS "P0040063",
    TRY_CAST(parts[140] AS BIGINT) AS "P0040064",
    TRY_CAST(parts[141] AS BIGINT) AS "P0040065",
    TRY_CAST(parts[142] AS BIGINT) AS "P0040066",
    TRY_CAST(parts[143] AS BIGINT) AS "P0040067",
    TRY_CAST(parts[144] AS BIGINT) AS "P0040068",
    TRY_CAST(parts[145] AS BIGINT) AS "P0040069",
    TRY_CAST(parts[146] AS BIGINT) AS "P0040070",
    TRY_CAST(parts[147] AS BIGINT) AS "P0040071",
    TRY_CAST(parts[148] AS BIGINT) AS "P0040072",
    TRY_CAST(parts[149] AS BIGINT) AS "P0040073",
    TRY_CAST(parts[150] AS BIGINT) AS "H0010001",
    TRY_CAST(parts[151] AS BIGINT) AS "H0010002",
    TRY_CAST(parts[152] AS BIGINT) AS "H0010003"
  FROM (SELECT st, string_split(line, ',') AS parts FROM d WHERE kind = 'segment2')
), g AS (SELECT *, TRY_CAST(nullif(regexp_extract(g0."LOGRECNO", '[0-9]+'), '') AS BIGINT) AS _r FROM g0),
a AS (SELECT *, TRY_CAST(nullif(regexp_extract(a0."LOGRECNO", '[0-9]+'), '') AS BIGINT) AS _r FROM a0),
b AS (SELECT *, TRY_CAST(nullif(regexp_extract(b0."LOGRECNO", '[0-9]+'), '') AS BIGINT) AS _r FROM b0)
SELECT
  2010 AS vintage,
    coalesce(g.st, a.st, b.st) AS file_state,
    g."FILEID",
    coalesce(g."STUSAB", a."STUSAB", b."STUSAB") AS "STUSAB",
    g."SUMLEV",
    g."GEOCOMP",
    g."CHARITER",
    g."CIFSN",
    coalesce(g."LOGRECNO", a."LOGRECNO", b."LOGRECNO") AS "LOGRECNO",
    g."REGION",
    g."DIVISION",
    g."STATE",
    g."COUNTY",
    g."COUNTYCC",
    g."COUNTYSC",
    g."COUSUB",
    g."COUSUBCC",
    g."COUSUBSC",
    g."PLACE",
    g."PLACECC",
    g."PLACESC",
    g."TRACT",
    g."BLKGRP",
    g."BLOCK",
    g."IUC",
    g."CONCIT",
    g."CONCITCC",
    g."CONCITSC",
    g."AIANHH",
    g."AIANHHFP",
    g."AIANHHCC",
    g."AIHHTLI",
    g."AITSCE",
    g."AITS",
    g."AITSCC",
    g."TTRACT",
    g."TBLKGRP",
    g."ANRC",
    g."ANRCCC",
    g."CBSA",
    g."CBSASC",
    g."METDIV",
    g."CSA",
    g."NECTA",
    g."NECTASC",
    g."NECTADIV",
    g."CNECTA",
    g."CBSAPCI",
    g."NECTAPCI",
    g."UA",
    g."UASC",
    g."UATYPE",
    g."UR",
    g."CD",
    g."SLDU",
    g."SLDL",
    g."VTD",
    g."VTDI",
    g."RESERVE2",
    g."ZCTA5",
    g."SUBMCD",
    g."SUBMCDCC",
    g."SDELM",
    g."SDSEC",
    g."SDUNI",
    g."AREALAND",
    g."AREAWATR",
    g."NAME",
    g."FUNCSTAT",
    g."GCUNI",
    g."POP100",
    g."HU100",
    g."INTPTLAT",
    g."INTPTLON",
    g."LSADC",
    g."PARTFLAG",
    g."RESERVE3",
    g."UGA",
    g."STATENS",
    g."COUNTYNS",
    g."COUSUBNS",
    g."PLACENS",
    g."CONCITNS",
    g."AIANHHNS",
    g."AITSNS",
    g."ANRCNS",
    g."SUBMCDNS",
    g."CD113",
    g."CD114",
    g."CD115",
    g."SLDU2",
    g."SLDU3",
    g."SLDU4",
    g."SLDL2",
    g."SLDL3",
    g."SLDL4",
    g."AIANHHSC",
    g."CSASC",
    g."CNECTASC",
    g."MEMI",
    g."NMEMI",
    g."PUMA",
    g."RESERVED",
    a."P0010001",
    a."P0010002",
    a."P0010003",
    a."P0010004",
    a."P0010005",
    a."P0010006",
    a."P0010007",
    a."P0010008",
    a."P0010009",
    a."P0010010",
    a."P0010011",
    a."P0010012",
    a."P0010013",
    a."P0010014",
    a."P0010015",
    a."P0010016",
    a."P0010017",
    a."P0010018",
    a."P0010019",
    a."P0010020",
    a."P0010021",
    a."P0010022",
    a."P0010023",
    a."P0010024",
    a."P0010025",
    a."P0010026",
    a."P0010027",
    a."P0010028",
    a."P0010029",
    a."P0010030",
    a."P0010031",
    a."P0010032",
    a."P0010033",
    a."P0010034",
    a."P0010035",
    a."P0010036",
    a."P0010037",
    a."P0010038",
    a."P0010039",
    a."P0010040",
    a."P0010041",
    a."P0010042",
    a."P0010043",
    a."P0010044",
    a."P0010045",
    a."P0010046",
    a."P0010047",
    a."P0010048",
    a."P0010049",
    a."P0010050",
    a."P0010051",
    a."P0010052",
    a."P0010053",
    a."P0010054",
    a."P0010055",
    a."P0010056",
    a."P0010057",
    a."P0010058",
    a."P0010059",
    a."P0010060",
    a."P0010061",
    a."P0010062",
    a."P0010063",
    a."P0010064",
    a."P0010065",
    a."P0010066",
    a."P0010067",
    a."P0010068",
    a."P0010069",
    a."P0010070",
    a."P0010071",
    a."P0020001",
    a."P0020002",
    a."P0020003",
    a."P0020004",
    a."P0020005",
    a."P0020006",
    a."P0020007",
    a."P0020008",
    a."P0020009",
    a."P0020010",
    a."P0020011",
    a."P0020012",
    a."P0020013",
    a."P0020014",
    a."P0020015",
    a."P0020016",
    a."P0020017",
    a."P0020018",
    a."P0020019",
    a."P0020020",
    a."P0020021",
    a."P0020022",
    a."P0020023",
    a."P0020024",
    a."P0020025",
    a."P0020026",
    a."P0020027",
    a."P0020028",
    a."P0020029",
    a."P0020030",
    a."P0020031",
    a."P0020032",
    a."P0020033",
    a."P0020034",
    a."P0020035",
    a."P0020036",
    a."P0020037",
    a."P0020038",
    a."P0020039",
    a."P0020040",
    a."P0020041",
    a."P0020042",
    a."P0020043",
    a."P0020044",
    a."P0020045",
    a."P0020046",
    a."P0020047",
    a."P0020048",
    a."P0020049",
    a."P0020050",
    a."P0020051",
    a."P0020052",
    a."P0020053",
    a."P0020054",
    a."P0020055",
    a."P0020056",
    a."P0020057",
    a."P0020058",
    a."P0020059",
    a."P0020060",
    a."P0020061",
    a."P0020062",
    a."P0020063",
    a."P0020064",
    a."P0020065",
    a."P0020066",
    a."P0020067",
    a."P0020068",
    a."P0020069",
    a."P0020070",
    a."P0020071",
    a."P0020072",
    a."P0020073",
    b."P0030001",
    b."P0030002",
    b."P0030003",
    b."P0030004",
    b."P0030005",
    b."P0030006",
    b."P0030007",
    b."P0030008",
    b."P0030009",
    b."P0030010",
    b."P0030011",
    b."P0030012",
    b."P0030013",
    b."P0030014",
    b."P0030015",
    b."P0030016",
    b."P0030017",
    b."P0030018",
    b."P0030019",
    b."P0030020",
    b."P0030021",
    b."P0030022",
    b."P0030023",
    b."P0030024",
    b."P0030025",
    b."P0030026",
    b."P0030027",
    b."P0030028",
    b."P0030029",
    b."P0030030",
    b."P0030031",
    b."P0030032",
    b."P0030033",
    b."P0030034",
    b."P0030035",
    b."P0030036",
    b."P0030037",
    b."P0030038",
    b."P0030039",
    b."P0030040",
    b."P0030041",
    b."P0030042",
    b."P0030043",
    b."P0030044",
    b."P0030045",
    b."P0030046",
    b."P0030047",
    b."P0030048",
    b."P0030049",
    b."P0030050",
    b."P0030051",
    b."P0030052",
    b."P0030053",
    b."P0030054",
    b."P0030055",
    b."P0030056",
    b."P0030057",
    b."P0030058",
    b."P0030059",
    b."P0030060",
    b."P0030061",
    b."P0030062",
    b."P0030063",
    b."P0030064",
    b."P0030065",
    b."P0030066",
    b."P0030067",
    b."P0030068",
    b."P0030069",
    b."P0030070",
    b."P0030071",
    b."P0040001",
    b."P0040002",
    b."P0040003",
    b."P0040004",
    b."P0040005",
    b."P0040006",
    b."P0040007",
    b."P0040008",
    b."P0040009",
    b."P0040010",
    b."P0040011",
    b."P0040012",
    b."P0040013",
    b."P0040014",
    b."P0040015",
    b."P0040016",
    b."P0040017",
    b."P0040018",
    b."P0040019",
    b."P0040020",
    b."P0040021",
    b."P0040022",
    b."P0040023",
    b."P0040024",
    b."P0040025",
    b."P0040026",
    b."P0040027",
    b."P0040028",
    b."P0040029",
    b."P0040030",
    b."P0040031",
    b."P0040032",
    b."P0040033",
    b."P0040034",
    b."P0040035",
    b."P0040036",
    b."P0040037",
    b."P0040038",
    b."P0040039",
    b."P0040040",
    b."P0040041",
    b."P0040042",
    b."P0040043",
    b."P0040044",
    b."P0040045",
    b."P0040046",
    b."P0040047",
    b."P0040048",
    b."P0040049",
    b."P0040050",
    b."P0040051",
    b."P0040052",
    b."P0040053",
    b."P0040054",
    b."P0040055",
    b."P0040056",
    b."P0040057",
    b."P0040058",
    b."P0040059",
    b."P0040060",
    b."P0040061",
    b."P0040062",
    b."P0040063",
    b."P0040064",
    b."P0040065",
    b."P0040066",
    b."P0040067",
    b."P0040068",
    b."P0040069",
    b."P0040070",
    b."P0040071",
    b."P0040072",
    b."P0040073",
    b."H0010001",
    b."H0010002",
    b."H0010003"
FROM g
FULL OUTER JOIN a ON g."STUSAB" = a."STUSAB" AND g._r = a._r
FULL OUTER JOIN b ON coalesce(g."STUSAB", a."STUSAB") = b."STUSAB" AND coalesce(g._r, a._r) = b._r
