"""Fixed lookup tables of the merchant domain (Brazilian states, size bands, personas).

All lookups are exact text matches: case, spaces and Unicode form matter.
"""

# Brazilian federative units: official Portuguese name (composed Unicode) -> two-letter code,
# followed by the five hand-typed variants the registry is known to contain.
STATE_ALIASES = {
    "São Paulo": "SP",
    "Minas Gerais": "MG",
    "Santa Catarina": "SC",
    "Paraná": "PR",
    "Rio de Janeiro": "RJ",
    "Goiás": "GO",
    "Pará": "PA",
    "Bahia": "BA",
    "Mato Grosso": "MT",
    "Rio Grande do Sul": "RS",
    "Maranhão": "MA",
    "Ceará": "CE",
    "Amazonas": "AM",
    "Distrito Federal": "DF",
    "Rondônia": "RO",
    "Espírito Santo": "ES",
    "Sergipe": "SE",
    "Roraima": "RR",
    "Tocantins": "TO",
    "Pernambuco": "PE",
    "Amapá": "AP",
    "Acre": "AC",
    "Paraíba": "PB",
    "Rio Grande do Norte": "RN",
    "Mato Grosso do Sul": "MS",
    "Alagoas": "AL",
    "Piauí": "PI",
    "Sao Paulo": "SP",
    "sc": "SC",
    "Parana": "PR",
    "Rj": "RJ",
    "Sc": "SC",
}

# Two-letter state code -> macro-region.
STATE_REGIONS = {
    "AC": "Norte", "AP": "Norte", "AM": "Norte", "PA": "Norte", "RO": "Norte", "RR": "Norte", "TO": "Norte",
    "AL": "Nordeste", "BA": "Nordeste", "CE": "Nordeste", "MA": "Nordeste", "PB": "Nordeste",
    "PE": "Nordeste", "PI": "Nordeste", "RN": "Nordeste", "SE": "Nordeste",
    "DF": "Centro-Oeste", "GO": "Centro-Oeste", "MT": "Centro-Oeste", "MS": "Centro-Oeste",
    "ES": "Sudeste", "MG": "Sudeste", "RJ": "Sudeste", "SP": "Sudeste",
    "PR": "Sul", "RS": "Sul", "SC": "Sul",
}

STATE_CODES = sorted(STATE_REGIONS)

# Declared monthly volume band -> ordinal code.
SIZE_BAND_CODES = {
    "0-2.5k": 1,
    "2.5k-5k": 2,
    "5k-10k": 3,
    "10k-25k": 4,
    "25k-50k": 5,
    "50k-100k": 6,
    "100k-500k": 7,
    "500k+": 8,
}

# Commercial persona -> fixed code; the alias is folded into its label first.
PERSONA_ALIASES = {"Digital - Micro": "Micro Empreendedor"}
PERSONA_CODES = {
    "Micro Empreendedor": 1,
    "Pequeno Empreendedor": 2,
    "SMB - Pequeno Porte e Ticket Baixo": 5,
    "SMB - Pequeno Porte e Ticket Medio": 6,
    "SMB - Pequeno Porte e Ticket Alto": 7,
    "Outro": 8,
    "SMB - Medio Porte e Ticket Baixo": 10,
    "SMB - Medio Porte e Ticket Medio": 11,
    "SMB - Medio Porte e Ticket Alto": 12,
    "SMB - Grande Porte e Ticket Baixo": 15,
    "SMB - Grande Porte e Ticket Medio": 16,
    "SMB - Grande Porte e Ticket Alto": 17,
}

MISSING = "Missing Value"
RARE = "Outro"
CREATED_PLACEHOLDER = "1990-01-01"
# Month numbering origin of the creation-month ordinal: February 2012 is 0.
ORDINAL_ORIGIN_YEAR, ORDINAL_ORIGIN_MONTH = 2012, 2
