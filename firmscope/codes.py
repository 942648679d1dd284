"""Registry codes and their labels."""

ACTIVE = "Ativa"
CLOSED = "Baixada"

# Registration status of an establishment.
STATUSES = {"01": "Nula", "02": ACTIVE, "03": "Suspensa", "04": "Inapta", "08": CLOSED}

# Size class of a company.
SIZE_NOT_REPORTED = "Não informado"
SIZES = {
    "00": SIZE_NOT_REPORTED,
    "01": "Microempresa",
    "03": "Empresa de pequeno porte",
    "05": "Demais",
}

# Economic sectors as inclusive ranges of activity divisions: (first, last, name).
SECTORS = (
    ("01", "03", "Agropecuária"),
    ("05", "09", "Indústrias extrativas"),
    ("10", "33", "Indústria de transformação"),
    ("35", "35", "Eletricidade e gás"),
    ("36", "39", "Água, esgoto e resíduos"),
    ("41", "43", "Construção"),
    ("45", "47", "Comércio"),
    ("49", "53", "Transporte e correio"),
    ("55", "56", "Alojamento e alimentação"),
    ("58", "63", "Informação e comunicação"),
    ("64", "66", "Atividades financeiras"),
    ("68", "68", "Atividades imobiliárias"),
    ("69", "75", "Serviços profissionais e técnicos"),
    ("77", "82", "Serviços administrativos"),
    ("84", "84", "Administração pública"),
    ("85", "85", "Educação"),
    ("86", "88", "Saúde e assistência social"),
    ("90", "93", "Artes e recreação"),
    ("94", "96", "Outros serviços"),
    ("97", "97", "Serviços domésticos"),
    ("99", "99", "Organismos internacionais"),
)
UNCLASSIFIED = "Não classificado"
SECTOR_NAMES = (*(name for _, _, name in SECTORS), UNCLASSIFIED)

# Values of `identificador_matriz` and `identificador_socio`.
HEAD_OFFICE = "1"
COMPANY_PARTNER = "1"
PERSON_PARTNER = "2"
