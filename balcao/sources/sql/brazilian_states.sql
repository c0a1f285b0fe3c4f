SELECT entry[:2] AS state, entry[4:] AS state_name, region
FROM (
    SELECT region, unnest(entries) AS entry
    FROM (VALUES
        ('Norte', ['AC Acre', 'AM Amazonas', 'AP Amapá', 'PA Pará', 'RO Rondônia', 'RR Roraima', 'TO Tocantins']),
        ('Nordeste', ['AL Alagoas', 'BA Bahia', 'CE Ceará', 'MA Maranhão', 'PB Paraíba', 'PE Pernambuco',
                      'PI Piauí', 'RN Rio Grande do Norte', 'SE Sergipe']),
        ('Centro-Oeste', ['DF Distrito Federal', 'GO Goiás', 'MS Mato Grosso do Sul', 'MT Mato Grosso']),
        ('Sudeste', ['ES Espírito Santo', 'MG Minas Gerais', 'RJ Rio de Janeiro', 'SP São Paulo']),
        ('Sul', ['PR Paraná', 'RS Rio Grande do Sul', 'SC Santa Catarina'])
    ) AS regions (region, entries)
)
